-- Gaussian kernel density per product column on a 200-point grid.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
matrix AS (SELECT billing_email, CAST(coalesce(sum(CASE WHEN base_product = 'hibiscus_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS hibiscus_brew, CAST(coalesce(sum(CASE WHEN base_product = 'ginger_switchel' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS ginger_switchel, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_6' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_6, CAST(coalesce(sum(CASE WHEN base_product = 'starter_crate' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS starter_crate, CAST(coalesce(sum(CASE WHEN base_product = 'lemon_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS lemon_brew, CAST(coalesce(sum(CASE WHEN base_product = 'classic_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS classic_brew, CAST(coalesce(sum(CASE WHEN base_product = 'culture_vials' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS culture_vials, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_12' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_12, CAST(coalesce(sum(CASE WHEN base_product = 'kefir_plain' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS kefir_plain, CAST(coalesce(sum(CASE WHEN base_product = 'soda_sampler' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS soda_sampler FROM lines GROUP BY billing_email),
long AS (SELECT billing_email, feature, CAST(value AS DOUBLE) AS value, pos FROM (UNPIVOT matrix ON hibiscus_brew, ginger_switchel, brew_mix_6, starter_crate, lemon_brew, classic_brew, culture_vials, brew_mix_12, kefir_plain, soda_sampler INTO NAME feature VALUE value) JOIN (SELECT unnest(['hibiscus_brew', 'ginger_switchel', 'brew_mix_6', 'starter_crate', 'lemon_brew', 'classic_brew', 'culture_vials', 'brew_mix_12', 'kefir_plain', 'soda_sampler']) AS feature, unnest(range(10)) AS pos) USING (feature)),
st AS (SELECT feature, count(*) AS n, min(value) AS lo, max(value) AS hi, stddev_samp(value) * pow(count(*), -0.2) AS h FROM long GROUP BY feature HAVING max(value) > min(value)),
grid AS (SELECT feature, n, h, i AS grid_index, (lo - 3 * h) + i * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS x FROM st, range(200) t(i))
SELECT g.feature, CAST(g.grid_index AS INTEGER) AS grid_index, g.x, sum(exp(-0.5 * ((g.x - l.value) / g.h) ** 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g JOIN long l USING (feature) GROUP BY g.feature, g.grid_index, g.x, g.n, g.h
