"""ML models trained on warehouse data: delivery risk, freight, categories, segments, recommendations, forecasts."""
