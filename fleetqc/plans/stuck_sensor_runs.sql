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
c AS (SELECT *, CASE WHEN lag(value) OVER w IS NULL OR value <> lag(value) OVER w THEN 1 ELSE 0 END AS chg
      FROM s WINDOW w AS (PARTITION BY panel_id ORDER BY "timestamp")),
r AS (SELECT *, sum(chg) OVER (PARTITION BY panel_id ORDER BY "timestamp" ROWS UNBOUNDED PRECEDING) AS run FROM c)
SELECT panel_id, max(value) AS value, min("timestamp") AS run_start, max("timestamp") AS run_end, count(*) AS readings
FROM r GROUP BY panel_id, run HAVING count(*) >= 8 AND max(value) <> 0
