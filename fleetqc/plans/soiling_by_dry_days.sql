WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
d AS (
    SELECT *, CASE panel_type WHEN 'monocrystalline' THEN 20.0 WHEN 'polycrystalline' THEN 16.5 WHEN 'thin_film' THEN 14.0 END AS base,
           CASE panel_type WHEN 'monocrystalline' THEN 0.006 WHEN 'polycrystalline' THEN 0.008 WHEN 'thin_film' THEN 0.010 END AS rate
    FROM cur WHERE irradiance_w_m2 > 100 AND efficiency_percent IS NOT NULL AND panel_age_months IS NOT NULL
),
r AS (SELECT site_id, "timestamp"::DATE AS day, efficiency_percent - base * (1 - rate * panel_age_months / 12.0) AS residual FROM d WHERE base IS NOT NULL),
rain AS (SELECT DISTINCT site_id, "timestamp"::DATE AS day FROM environmental_data WHERE precipitation_mm > 0),
s AS (SELECT r.*, r.day - rain.day AS dry_days FROM r ASOF JOIN rain ON r.site_id = rain.site_id AND r.day >= rain.day)
SELECT site_id, dry_days::INT AS dry_days, count(DISTINCT day) AS days, count(*) AS readings, avg(residual) AS mean_residual
FROM s GROUP BY site_id, dry_days
