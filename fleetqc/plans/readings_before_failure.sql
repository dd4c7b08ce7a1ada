WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
cf AS (SELECT * FROM failure_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1),
j AS (SELECT f.event_id, f.panel_id, f.failure_date, c.power_output_kw, c.efficiency_percent, c.irradiance_w_m2, c.panel_id AS hit
      FROM cf f LEFT JOIN cur c ON c.panel_id = f.panel_id
           AND c."timestamp" >= CAST(f.failure_date AS TIMESTAMP) - INTERVAL 7 DAY AND c."timestamp" < CAST(f.failure_date AS TIMESTAMP)
      WHERE f.failure_date IS NOT NULL)
SELECT event_id, panel_id, failure_date, count(hit) AS n_readings, avg(power_output_kw) AS mean_power_kw, min(power_output_kw) AS min_power_kw,
       avg(efficiency_percent) FILTER (WHERE irradiance_w_m2 > 100) AS mean_efficiency
FROM j GROUP BY event_id, panel_id, failure_date
