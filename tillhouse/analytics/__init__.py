"""Reports that supplement the dashboard: trends, buyers, products, payments, deliveries and approximate metrics."""
