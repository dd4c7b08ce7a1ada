WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
r AS (SELECT * FROM cur WHERE irradiance_w_m2 > 100 AND power_output_kw IS NOT NULL AND panel_type IS NOT NULL),
p AS (SELECT *, median(power_output_kw) OVER g AS med, count(*) OVER g AS peers FROM r WINDOW g AS (PARTITION BY site_id, panel_type, "timestamp"))
SELECT panel_id, count(*) AS compared_readings, 100 * sum(power_output_kw) / sum(med) AS relative_output_pct
FROM p WHERE peers >= 3 AND med > 0 GROUP BY panel_id
