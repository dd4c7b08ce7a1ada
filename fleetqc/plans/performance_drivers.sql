WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
w AS (
    SELECT DISTINCT site_id, "timestamp", precipitation_mm,
           CASE WHEN ambient_temperature_c BETWEEN -10 AND 45 THEN ambient_temperature_c END AS ambient_temperature_c,
           CASE WHEN humidity_percent BETWEEN 20 AND 95 THEN humidity_percent END AS humidity_percent,
           CASE WHEN wind_speed_ms BETWEEN 0 AND 15 THEN wind_speed_ms END AS wind_speed_ms,
           CASE WHEN dust_level BETWEEN 1 AND 5 THEN dust_level END AS dust_level
    FROM environmental_data
),
r AS (
    SELECT c.*, w.* EXCLUDE (site_id, "timestamp")
    FROM cur c LEFT JOIN w ON w.site_id = c.site_id AND w."timestamp" = date_trunc('hour', c."timestamp") WHERE irradiance_w_m2 > 100
),
l AS (
    SELECT site_id, unnest(['power_output_kw', 'efficiency_percent']) AS measure, unnest([power_output_kw, efficiency_percent]) AS x,
           [irradiance_w_m2, panel_temperature_c, panel_age_months, ambient_temperature_c, humidity_percent, wind_speed_ms, dust_level, precipitation_mm]::DOUBLE[] AS y
    FROM r
),
p AS (SELECT site_id, measure, x, unnest(['irradiance_w_m2', 'panel_temperature_c', 'panel_age_months', 'ambient_temperature_c', 'humidity_percent', 'wind_speed_ms', 'dust_level', 'precipitation_mm']) AS driver, unnest(y) AS y FROM l)
SELECT site_id, measure, driver, count(*) FILTER (x IS NOT NULL AND y IS NOT NULL) AS n,
       CASE WHEN min(x) FILTER (y IS NOT NULL) < max(x) FILTER (y IS NOT NULL) AND min(y) FILTER (x IS NOT NULL) < max(y) FILTER (x IS NOT NULL)
            THEN corr(x, y) FILTER (x IS NOT NULL AND y IS NOT NULL) END AS correlation
FROM p GROUP BY site_id, measure, driver
