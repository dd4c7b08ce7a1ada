WITH w AS (SELECT DISTINCT * FROM environmental_data)
SELECT site_id, 'ambient_temperature_c' AS column_name, count(ambient_temperature_c) AS checked,
       count(*) FILTER (WHERE ambient_temperature_c < -10 OR ambient_temperature_c > 45) AS violations FROM w GROUP BY site_id
UNION ALL
SELECT site_id, 'humidity_percent', count(humidity_percent), count(*) FILTER (WHERE humidity_percent < 20 OR humidity_percent > 95) FROM w GROUP BY site_id
UNION ALL
SELECT site_id, 'wind_speed_ms', count(wind_speed_ms), count(*) FILTER (WHERE wind_speed_ms < 0 OR wind_speed_ms > 15) FROM w GROUP BY site_id
UNION ALL
SELECT site_id, 'dust_level', count(dust_level), count(*) FILTER (WHERE dust_level < 1 OR dust_level > 5) FROM w GROUP BY site_id
UNION ALL
SELECT site_id, 'weather_condition', count(weather_condition),
       count(*) FILTER (WHERE weather_condition NOT IN ('sunny', 'partly_cloudy', 'cloudy', 'rainy')) FROM w GROUP BY site_id
