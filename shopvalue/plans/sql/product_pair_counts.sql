-- Joint distribution of units for every pair of product columns.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
matrix AS (SELECT billing_email, CAST(coalesce(sum(CASE WHEN base_product = 'hibiscus_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS hibiscus_brew, CAST(coalesce(sum(CASE WHEN base_product = 'ginger_switchel' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS ginger_switchel, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_6' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_6, CAST(coalesce(sum(CASE WHEN base_product = 'starter_crate' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS starter_crate, CAST(coalesce(sum(CASE WHEN base_product = 'lemon_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS lemon_brew, CAST(coalesce(sum(CASE WHEN base_product = 'classic_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS classic_brew, CAST(coalesce(sum(CASE WHEN base_product = 'culture_vials' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS culture_vials, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_12' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_12, CAST(coalesce(sum(CASE WHEN base_product = 'kefir_plain' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS kefir_plain, CAST(coalesce(sum(CASE WHEN base_product = 'soda_sampler' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS soda_sampler FROM lines GROUP BY billing_email),
long AS (SELECT billing_email, feature, CAST(value AS DOUBLE) AS value, pos FROM (UNPIVOT matrix ON hibiscus_brew, ginger_switchel, brew_mix_6, starter_crate, lemon_brew, classic_brew, culture_vials, brew_mix_12, kefir_plain, soda_sampler INTO NAME feature VALUE value) JOIN (SELECT unnest(['hibiscus_brew', 'ginger_switchel', 'brew_mix_6', 'starter_crate', 'lemon_brew', 'classic_brew', 'culture_vials', 'brew_mix_12', 'kefir_plain', 'soda_sampler']) AS feature, unnest(range(10)) AS pos) USING (feature))
SELECT a.feature AS feature_x, b.feature AS feature_y, CAST(a.value AS BIGINT) AS x, CAST(b.value AS BIGINT) AS y, CAST(count(*) AS BIGINT) AS customers
FROM long a JOIN long b ON a.billing_email IS NOT DISTINCT FROM b.billing_email AND a.pos < b.pos
GROUP BY 1, 2, 3, 4
