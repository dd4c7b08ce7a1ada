WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
s AS (SELECT panel_id, "timestamp" FROM cur
      WHERE year("timestamp") = 2023 AND "timestamp" = date_trunc('hour', "timestamp") AND hour("timestamp") % 6 = 0),
g AS (SELECT panel_id, min("timestamp") AS first_slot, max("timestamp") AS last_slot, count(DISTINCT "timestamp") AS present_slots
      FROM s GROUP BY panel_id)
SELECT panel_id, first_slot, last_slot, CAST(date_diff('hour', first_slot, last_slot) / 6 + 1 AS BIGINT) AS expected_slots,
       present_slots, CAST(date_diff('hour', first_slot, last_slot) / 6 + 1 AS BIGINT) - present_slots AS missing_slots
FROM g
