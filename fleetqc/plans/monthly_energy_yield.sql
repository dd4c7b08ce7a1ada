WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
r AS (SELECT DISTINCT panel_id, rated_power_kw FROM panel_registry WHERE rated_power_kw > 0),
s AS (
    SELECT panel_id, site_id, "timestamp", power_output_kw AS p, irradiance_w_m2 AS g, lead(power_output_kw) OVER w AS p2,
           lead(irradiance_w_m2) OVER w AS g2, date_diff('microsecond', "timestamp", lead("timestamp") OVER w) / 3.6e9 AS hours
    FROM cur WHERE power_output_kw IS NOT NULL AND irradiance_w_m2 IS NOT NULL
    WINDOW w AS (PARTITION BY panel_id ORDER BY "timestamp")
),
i AS (
    SELECT site_id, date_trunc('month', "timestamp")::DATE AS month, hours, (p + p2) / 2 * hours AS energy, rated_power_kw * (g + g2) / 2000 * hours AS rated
    FROM s LEFT JOIN r USING (panel_id) WHERE hours <= 6 AND year("timestamp") = 2023
)
SELECT site_id, month, sum(hours) AS panel_hours, sum(energy) AS energy_kwh,
       100 * sum(energy) FILTER (rated IS NOT NULL) / nullif(sum(rated), 0) AS performance_ratio
FROM i GROUP BY site_id, month
