WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
e AS (SELECT panel_id, site_id, "timestamp", efficiency_percent AS v, irradiance_w_m2 FROM cur WHERE efficiency_percent IS NOT NULL),
st AS (SELECT site_id, count(*) AS n, avg(v) AS m0, stddev_samp(v) AS sd0, min(v) AS lo, max(v) AS hi FROM e GROUP BY site_id),
m AS (SELECT site_id, n, lo, hi, CASE WHEN lo = hi THEN lo ELSE m0 END AS mean,
             CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd0 END AS std_dev FROM st),
i AS (SELECT site_id, n, mean, std_dev, CASE WHEN 6 * std_dev IS NULL OR (22.0 - 15.0) IS NULL THEN NULL WHEN 6 * std_dev <> 0 THEN (22.0 - 15.0) / (6 * std_dev)
                  WHEN (22.0 - 15.0) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (22.0 - 15.0) < 0 THEN CAST('-Infinity' AS DOUBLE) END AS cp,
       CASE WHEN 3 * std_dev IS NULL OR (22.0 - mean) IS NULL THEN NULL WHEN 3 * std_dev <> 0 THEN (22.0 - mean) / (3 * std_dev)
                  WHEN (22.0 - mean) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (22.0 - mean) < 0 THEN CAST('-Infinity' AS DOUBLE) END AS cpu,
       CASE WHEN 3 * std_dev IS NULL OR (mean - 15.0) IS NULL THEN NULL WHEN 3 * std_dev <> 0 THEN (mean - 15.0) / (3 * std_dev)
                  WHEN (mean - 15.0) > 0 THEN CAST('Infinity' AS DOUBLE) WHEN (mean - 15.0) < 0 THEN CAST('-Infinity' AS DOUBLE) END AS cpl FROM m)
SELECT site_id, n, mean, std_dev, cp, cpu, cpl, CASE WHEN cpu IS NULL OR cpl IS NULL THEN NULL ELSE least(cpu, cpl) END AS cpk FROM i
