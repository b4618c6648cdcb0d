-- Natural log of each cell, NULL where units are not positive.
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
matrix AS (SELECT billing_email, CAST(coalesce(sum(CASE WHEN base_product = 'hibiscus_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS hibiscus_brew, CAST(coalesce(sum(CASE WHEN base_product = 'ginger_switchel' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS ginger_switchel, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_6' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_6, CAST(coalesce(sum(CASE WHEN base_product = 'starter_crate' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS starter_crate, CAST(coalesce(sum(CASE WHEN base_product = 'lemon_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS lemon_brew, CAST(coalesce(sum(CASE WHEN base_product = 'classic_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS classic_brew, CAST(coalesce(sum(CASE WHEN base_product = 'culture_vials' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS culture_vials, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_12' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_12, CAST(coalesce(sum(CASE WHEN base_product = 'kefir_plain' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS kefir_plain, CAST(coalesce(sum(CASE WHEN base_product = 'soda_sampler' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS soda_sampler FROM lines GROUP BY billing_email)
SELECT billing_email, CASE WHEN hibiscus_brew > 0 THEN ln(hibiscus_brew) END AS hibiscus_brew, CASE WHEN ginger_switchel > 0 THEN ln(ginger_switchel) END AS ginger_switchel, CASE WHEN brew_mix_6 > 0 THEN ln(brew_mix_6) END AS brew_mix_6, CASE WHEN starter_crate > 0 THEN ln(starter_crate) END AS starter_crate, CASE WHEN lemon_brew > 0 THEN ln(lemon_brew) END AS lemon_brew, CASE WHEN classic_brew > 0 THEN ln(classic_brew) END AS classic_brew, CASE WHEN culture_vials > 0 THEN ln(culture_vials) END AS culture_vials, CASE WHEN brew_mix_12 > 0 THEN ln(brew_mix_12) END AS brew_mix_12, CASE WHEN kefir_plain > 0 THEN ln(kefir_plain) END AS kefir_plain, CASE WHEN soda_sampler > 0 THEN ln(soda_sampler) END AS soda_sampler FROM matrix
