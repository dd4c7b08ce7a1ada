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
mr AS (
    SELECT *, abs(value - lag(value) OVER (PARTITION BY panel_id ORDER BY "timestamp")) AS moving_range FROM s
),
st AS (
    SELECT panel_id, count(*) AS n, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
           avg(moving_range) AS mmr
    FROM mr GROUP BY panel_id
),
lim AS (
    SELECT panel_id, n,
           CASE WHEN lo = hi THEN lo ELSE m END AS cl,
           CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd END AS std_dev,
           mmr AS mean_moving_range
    FROM st
),
lim2 AS (
    SELECT *, CASE WHEN mean_moving_range > 0 THEN mean_moving_range ELSE std_dev / 1.128 END AS spread FROM lim
),
limits AS (
    SELECT panel_id, n, cl, std_dev, mean_moving_range, cl + 2.66 * spread AS ucl, cl - 2.66 * spread AS lcl FROM lim2
)
SELECT mr.panel_id, mr."timestamp", mr.value, l.cl, l.ucl, l.lcl,
       coalesce(mr.value > l.ucl OR mr.value < l.lcl, false) AS out_of_control
FROM mr JOIN limits l USING (panel_id)
