-- uses: exported_orders, consecutive_files
WITH snapshots AS (
    SELECT export_date AS day, order_id, count(*) AS n,
           list_sort(list(DISTINCT struct_pack(*COLUMNS(* EXCLUDE (export_date))))) AS content
    FROM exported_orders WHERE order_id IS NOT NULL GROUP BY export_date, order_id
), sides AS (
    FROM consecutive_files JOIN snapshots ON day IN (export_date, previous_date) WHERE table_name = 'orders'
)
SELECT export_date, order_id, previous_date,
       CASE WHEN o.n IS NULL THEN 'added' WHEN n.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
       ifnull(o.n, 0) AS old_rows, ifnull(n.n, 0) AS new_rows
FROM (FROM sides WHERE day = previous_date) o
FULL JOIN (FROM sides WHERE day = export_date) n USING (export_date, previous_date, order_id)
WHERE o.content IS DISTINCT FROM n.content
