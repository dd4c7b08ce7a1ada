WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
d AS (SELECT *, CASE panel_type WHEN 'monocrystalline' THEN 20.0 WHEN 'polycrystalline' THEN 16.5 WHEN 'thin_film' THEN 14.0 END AS base,
                CASE panel_type WHEN 'monocrystalline' THEN 0.006 WHEN 'polycrystalline' THEN 0.008 WHEN 'thin_film' THEN 0.010 END AS rate
      FROM cur
      WHERE irradiance_w_m2 > 100 AND efficiency_percent IS NOT NULL AND panel_age_months IS NOT NULL
        AND panel_type IN ('monocrystalline', 'polycrystalline', 'thin_film')),
dd AS (SELECT *, base * (1 - rate * panel_age_months / 12.0) AS expected_efficiency FROM d)
SELECT panel_id, "timestamp", expected_efficiency, efficiency_percent - expected_efficiency AS residual FROM dd
