WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
l AS (SELECT * FROM cur QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY "timestamp" DESC) = 1)
SELECT panel_id, site_id, "timestamp" AS last_timestamp, received_at AS last_received_at, power_output_kw, efficiency_percent,
       date_diff('microsecond', "timestamp", max("timestamp") OVER ()) / 3.6e9 AS silent_hours
FROM l
