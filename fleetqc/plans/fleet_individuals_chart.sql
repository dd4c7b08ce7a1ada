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
f AS (SELECT row_number() OVER (ORDER BY panel_id, "timestamp") AS position, panel_id, "timestamp", value FROM s),
fm AS (SELECT *, abs(value - lag(value) OVER (ORDER BY position)) AS moving_range FROM f),
st AS (SELECT avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi, count(*) AS n,
              avg(moving_range) AS mmr FROM fm),
l AS (SELECT CASE WHEN lo = hi THEN lo ELSE m END AS cl,
             CASE WHEN mmr > 0 THEN mmr ELSE (CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd END) / 1.128 END AS spread FROM st)
SELECT position, panel_id, "timestamp", value, moving_range, cl, cl + 2.66 * spread AS ucl, cl - 2.66 * spread AS lcl,
       coalesce(value > cl + 2.66 * spread OR value < cl - 2.66 * spread, false) AS out_of_control
FROM fm, l
