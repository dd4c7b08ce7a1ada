WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
d AS (
    SELECT panel_id, "timestamp", irradiance_w_m2,
           CASE WHEN hour("timestamp") BETWEEN 6 AND 18
                THEN 800 * (1 + 0.3 * sin(2 * pi() * (dayofyear("timestamp") - 80) / 365)) * (1 + 0.8 * sin(pi() * (hour("timestamp") - 6) / 12))
                ELSE 0 END AS clear_sky_w_m2
    FROM cur WHERE irradiance_w_m2 IS NOT NULL
)
SELECT panel_id, "timestamp", clear_sky_w_m2, irradiance_w_m2 - clear_sky_w_m2 AS residual_w_m2 FROM d
