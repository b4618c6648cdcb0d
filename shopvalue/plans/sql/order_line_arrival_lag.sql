-- How late lines arrive after their order was placed, per order month.
WITH firsts AS (SELECT line_id, min(loaded_at) AS arrived, arg_min(date_created, loaded_at) AS placed FROM order_lines GROUP BY line_id),
f AS (SELECT *, (epoch_us(arrived) - epoch_us(placed)) / 1e6 AS lag FROM firsts WHERE placed IS NOT NULL)
SELECT strftime(placed, '%Y-%m') AS year_month, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE lag > 86400) AS BIGINT) AS late_lines,
       count(*) FILTER (WHERE lag > 86400)::DOUBLE / count(*) AS late_share, CAST(floor(max(lag) / 86400) AS BIGINT) AS max_lag_days
FROM f GROUP BY 1
