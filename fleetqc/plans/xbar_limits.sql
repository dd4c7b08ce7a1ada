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
st AS (SELECT panel_id, count(*) AS n, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi
       FROM s GROUP BY panel_id),
b AS (SELECT panel_id, n, CASE WHEN lo = hi THEN lo ELSE m END AS cl,
             CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd END AS std_dev FROM st)
SELECT panel_id, n, cl, std_dev,
       cl + 0.577 * (CASE WHEN std_dev > 0 THEN std_dev ELSE 0.001 END) AS ucl,
       cl - 0.577 * (CASE WHEN std_dev > 0 THEN std_dev ELSE 0.001 END) AS lcl
FROM b
