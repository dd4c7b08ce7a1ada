WITH readings AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(power_output_kw) THEN power_output_kw END AS power_output_kw,
        CASE WHEN NOT isnan(efficiency_percent) THEN efficiency_percent END AS efficiency_percent)
    FROM panel_performance QUALIFY row_number() OVER (PARTITION BY panel_id, timestamp ORDER BY received_at DESC) = 1
)
SELECT panel_id, CAST(timestamp AS DATE) AS day, count(*) AS readings, avg(power_output_kw) AS mean_power_kw, max(power_output_kw) AS max_power_kw,
    avg(efficiency_percent) FILTER (irradiance_w_m2 > 100) AS mean_efficiency, max(received_at) AS last_received_at
FROM readings GROUP BY ALL
