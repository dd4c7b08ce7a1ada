WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
o AS (SELECT panel_id, "timestamp", efficiency_percent,
             CASE WHEN irradiance_w_m2 > 100 THEN (power_output_kw / 2.0) / (irradiance_w_m2 / 1000.0) * 100.0 ELSE 0.0 END AS observed_efficiency
      FROM cur WHERE power_output_kw IS NOT NULL AND irradiance_w_m2 IS NOT NULL)
SELECT panel_id, "timestamp", observed_efficiency, efficiency_percent - observed_efficiency AS difference FROM o
