WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
d AS (SELECT panel_id, panel_type, efficiency_percent AS y, panel_age_months AS x FROM cur
      WHERE irradiance_w_m2 > 100 AND efficiency_percent IS NOT NULL AND panel_age_months IS NOT NULL
        AND panel_type IN ('monocrystalline', 'polycrystalline', 'thin_film')),
g AS (SELECT panel_id, panel_type, count(*) AS n,
             CASE WHEN var_samp(x) > 0 THEN covar_samp(x, y) / var_samp(x) END AS slope_per_month FROM d GROUP BY panel_id, panel_type),
k AS (SELECT *, CASE panel_type WHEN 'monocrystalline' THEN 20.0 WHEN 'polycrystalline' THEN 16.5 ELSE 14.0 END AS base,
                CASE panel_type WHEN 'monocrystalline' THEN 0.006 WHEN 'polycrystalline' THEN 0.008 ELSE 0.010 END AS nominal FROM g)
SELECT panel_id, panel_type, n, slope_per_month, -12.0 * slope_per_month / base AS observed_rate_per_year,
       nominal AS nominal_rate_per_year, -12.0 * slope_per_month / base - nominal AS excess_rate_per_year
FROM k
