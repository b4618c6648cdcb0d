-- Current status per order from the change feed.
WITH dedup AS (SELECT DISTINCT change_id, order_id, status, changed_at FROM order_status_changes),
latest AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS changed_at,
  arg_max(change_id, (changed_at, change_id)) AS change_id, CAST(count(DISTINCT change_id) AS BIGINT) AS changes FROM dedup GROUP BY order_id)
SELECT order_id, status, changed_at, change_id, changes FROM latest
