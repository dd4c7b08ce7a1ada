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
grid AS (SELECT s.site_id, CAST(m.month AS DATE) AS month FROM (SELECT DISTINCT site_id FROM sites) s,
         range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 MONTH) AS m(month)),
r AS (SELECT site_id, CAST(date_trunc('month', "timestamp") AS DATE) AS month, count(*) AS readings,
             avg(efficiency_percent) FILTER (WHERE irradiance_w_m2 > 100) AS mean_efficiency
      FROM cur WHERE year("timestamp") = 2023 GROUP BY ALL),
f AS (SELECT site_id, CAST(date_trunc('month', failure_date) AS DATE) AS month, count(*) AS failures,
             coalesce(sum(repair_cost_usd), 0.0) AS repair_cost, coalesce(sum(downtime_hours), 0.0) AS downtime_hours
      FROM cf WHERE year(failure_date) = 2023 GROUP BY ALL)
SELECT g.site_id, g.month, CAST(coalesce(r.readings, 0) AS BIGINT) AS readings, r.mean_efficiency,
       CAST(coalesce(f.failures, 0) AS BIGINT) AS failures, coalesce(f.repair_cost, 0.0) AS repair_cost,
       coalesce(f.downtime_hours, 0.0) AS downtime_hours
FROM grid g LEFT JOIN r ON r.site_id = g.site_id AND r.month = g.month LEFT JOIN f ON f.site_id = g.site_id AND f.month = g.month
