WITH RECURSIVE sightings AS (
    SELECT customer_id, customer_unique_id AS buyer FROM raw_customers WHERE buyer IS NOT NULL
    UNION SELECT customer_id, customer_unique_id AS buyer FROM customer_updates WHERE buyer IS NOT NULL
), links AS MATERIALIZED (
    SELECT DISTINCT a.buyer, b.buyer AS other
    FROM sightings a JOIN sightings b USING (customer_id) WHERE a.buyer <> b.buyer
), reached AS (
    SELECT DISTINCT buyer AS origin, buyer FROM sightings
    UNION SELECT origin, other FROM reached JOIN links USING (buyer)
)
SELECT origin AS customer_unique_id, min(buyer) AS group_id, count(*) AS group_size FROM reached GROUP BY origin
