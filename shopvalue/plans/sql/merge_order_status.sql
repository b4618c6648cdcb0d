-- Latest change per order merged into the order table.
WITH dedup AS (SELECT DISTINCT change_id, order_id, status, changed_at FROM order_status_changes),
latest AS (SELECT order_id, arg_max(status, (changed_at, change_id)) AS status, max(changed_at) AS changed_at,
  arg_max(change_id, (changed_at, change_id)) AS change_id, CAST(count(DISTINCT change_id) AS BIGINT) AS changes FROM dedup GROUP BY order_id)
SELECT coalesce(l.order_id, h.order_id) AS order_id, coalesce(l.status, h.status) AS status, l.changed_at AS status_changed_at,
       h.status AS header_status, h.order_id IS NOT NULL AS in_headers, CAST(coalesce(l.changes, 0) AS BIGINT) AS changes
FROM latest l FULL OUTER JOIN order_headers h ON l.order_id = h.order_id
