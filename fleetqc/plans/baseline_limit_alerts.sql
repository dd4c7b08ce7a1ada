WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
s AS (SELECT panel_id, "timestamp", power_output_kw AS value FROM cur WHERE power_output_kw IS NOT NULL),
b AS (SELECT * FROM s WHERE "timestamp" < TIMESTAMP '2023-07-01 00:00:00'),
bmr AS (SELECT *, abs(value - lag(value) OVER (PARTITION BY panel_id ORDER BY "timestamp")) AS moving_range FROM b),
st AS (SELECT panel_id, count(*) AS n, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
              avg(moving_range) AS mmr FROM bmr GROUP BY panel_id),
l1 AS (SELECT panel_id, CASE WHEN lo = hi THEN lo ELSE m END AS cl,
              CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd END AS sd0, mmr FROM st),
l2 AS (SELECT panel_id, cl, CASE WHEN mmr > 0 THEN mmr ELSE sd0 / 1.128 END AS spread FROM l1),
lim AS (SELECT panel_id, cl + 2.66 * spread AS ucl, cl - 2.66 * spread AS lcl FROM l2 WHERE spread IS NOT NULL)
SELECT s.panel_id, s."timestamp", s.value, lim.ucl, lim.lcl
FROM s JOIN lim USING (panel_id)
WHERE s."timestamp" >= TIMESTAMP '2023-07-01 00:00:00' AND (s.value > lim.ucl OR s.value < lim.lcl)
