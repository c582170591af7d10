"""Warehouse models: five staging views, three dimensions, the fact table and the derived sales model."""
