-- z-scores of each product column (population standard deviation).
WITH lines AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY loaded_at DESC) AS rn FROM order_lines) WHERE rn = 1),
matrix AS (SELECT billing_email, CAST(coalesce(sum(CASE WHEN base_product = 'hibiscus_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS hibiscus_brew, CAST(coalesce(sum(CASE WHEN base_product = 'ginger_switchel' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS ginger_switchel, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_6' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_6, CAST(coalesce(sum(CASE WHEN base_product = 'starter_crate' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS starter_crate, CAST(coalesce(sum(CASE WHEN base_product = 'lemon_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS lemon_brew, CAST(coalesce(sum(CASE WHEN base_product = 'classic_brew' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS classic_brew, CAST(coalesce(sum(CASE WHEN base_product = 'culture_vials' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS culture_vials, CAST(coalesce(sum(CASE WHEN base_product = 'brew_mix_12' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS brew_mix_12, CAST(coalesce(sum(CASE WHEN base_product = 'kefir_plain' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS kefir_plain, CAST(coalesce(sum(CASE WHEN base_product = 'soda_sampler' THEN coalesce(quantity, 0) END), 0) AS BIGINT) AS soda_sampler FROM lines GROUP BY billing_email),
s AS (SELECT avg(hibiscus_brew) AS m_hibiscus_brew, stddev_pop(hibiscus_brew) AS s_hibiscus_brew, avg(ginger_switchel) AS m_ginger_switchel, stddev_pop(ginger_switchel) AS s_ginger_switchel, avg(brew_mix_6) AS m_brew_mix_6, stddev_pop(brew_mix_6) AS s_brew_mix_6, avg(starter_crate) AS m_starter_crate, stddev_pop(starter_crate) AS s_starter_crate, avg(lemon_brew) AS m_lemon_brew, stddev_pop(lemon_brew) AS s_lemon_brew, avg(classic_brew) AS m_classic_brew, stddev_pop(classic_brew) AS s_classic_brew, avg(culture_vials) AS m_culture_vials, stddev_pop(culture_vials) AS s_culture_vials, avg(brew_mix_12) AS m_brew_mix_12, stddev_pop(brew_mix_12) AS s_brew_mix_12, avg(kefir_plain) AS m_kefir_plain, stddev_pop(kefir_plain) AS s_kefir_plain, avg(soda_sampler) AS m_soda_sampler, stddev_pop(soda_sampler) AS s_soda_sampler FROM matrix)
SELECT billing_email, CASE WHEN s_hibiscus_brew = 0 THEN 0.0 ELSE (hibiscus_brew - m_hibiscus_brew) / s_hibiscus_brew END AS hibiscus_brew, CASE WHEN s_ginger_switchel = 0 THEN 0.0 ELSE (ginger_switchel - m_ginger_switchel) / s_ginger_switchel END AS ginger_switchel, CASE WHEN s_brew_mix_6 = 0 THEN 0.0 ELSE (brew_mix_6 - m_brew_mix_6) / s_brew_mix_6 END AS brew_mix_6, CASE WHEN s_starter_crate = 0 THEN 0.0 ELSE (starter_crate - m_starter_crate) / s_starter_crate END AS starter_crate, CASE WHEN s_lemon_brew = 0 THEN 0.0 ELSE (lemon_brew - m_lemon_brew) / s_lemon_brew END AS lemon_brew, CASE WHEN s_classic_brew = 0 THEN 0.0 ELSE (classic_brew - m_classic_brew) / s_classic_brew END AS classic_brew, CASE WHEN s_culture_vials = 0 THEN 0.0 ELSE (culture_vials - m_culture_vials) / s_culture_vials END AS culture_vials, CASE WHEN s_brew_mix_12 = 0 THEN 0.0 ELSE (brew_mix_12 - m_brew_mix_12) / s_brew_mix_12 END AS brew_mix_12, CASE WHEN s_kefir_plain = 0 THEN 0.0 ELSE (kefir_plain - m_kefir_plain) / s_kefir_plain END AS kefir_plain, CASE WHEN s_soda_sampler = 0 THEN 0.0 ELSE (soda_sampler - m_soda_sampler) / s_soda_sampler END AS soda_sampler FROM matrix, s
