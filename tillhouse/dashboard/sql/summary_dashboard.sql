-- The summary changes how the dashboard is computed, not what it shows.
-- uses: sales_dashboard
SELECT * FROM sales_dashboard
