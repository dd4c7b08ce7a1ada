WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), w AS (SELECT DISTINCT * FROM environmental_data),
j AS (SELECT f.event_id, f.site_id, f.failure_date, w.site_id AS hit, w.ambient_temperature_c, w.humidity_percent, w.wind_speed_ms,
             w.precipitation_mm, w.weather_condition
      FROM cf f LEFT JOIN w ON w.site_id = f.site_id AND CAST(w."timestamp" AS DATE) = f.failure_date)
SELECT event_id, site_id, failure_date, count(hit) AS weather_hours, avg(ambient_temperature_c) AS mean_temperature_c,
       avg(humidity_percent) AS mean_humidity_percent, max(wind_speed_ms) AS max_wind_ms, sum(precipitation_mm) AS total_precipitation_mm,
       count(*) FILTER (WHERE nullif(lower(regexp_replace(weather_condition, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') = 'rainy') AS rainy_hours
FROM j GROUP BY event_id, site_id, failure_date
