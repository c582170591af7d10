"""Data quality: rules on models and raw tables, quarantine, profiling, reconciliation and load anomaly alerts."""
