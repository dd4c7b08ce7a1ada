WITH v AS (
    SELECT 'power_output_kw' AS column_name, CAST(power_output_kw AS DOUBLE) AS value FROM panel_performance
    UNION ALL SELECT 'efficiency_percent', efficiency_percent FROM panel_performance
    UNION ALL SELECT 'panel_temperature_c', panel_temperature_c FROM panel_performance
    UNION ALL SELECT 'irradiance_w_m2', irradiance_w_m2 FROM panel_performance
    UNION ALL SELECT 'panel_age_months', panel_age_months FROM panel_performance
    UNION ALL SELECT 'maintenance_flag', CAST(maintenance_flag AS DOUBLE) FROM panel_performance
),
k AS (SELECT * FROM v WHERE value IS NOT NULL AND NOT isnan(value))
SELECT column_name, count(*) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM k GROUP BY column_name
