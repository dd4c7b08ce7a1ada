WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
s AS (SELECT panel_id, "timestamp", power_output_kw AS value FROM cur WHERE power_output_kw IS NOT NULL),
rr AS (
    SELECT *,
           CASE WHEN count(value) OVER w = 5 THEN max(value) OVER w - min(value) OVER w END AS rolling_range
    FROM s
    WINDOW w AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
st AS (SELECT panel_id, count(*) AS n, avg(rolling_range) AS cl FROM rr GROUP BY panel_id)
SELECT rr.panel_id, rr."timestamp", rr.rolling_range, st.cl, 2.114 * st.cl AS ucl, 0.0 AS lcl,
       rr.rolling_range > 2.114 * st.cl OR rr.rolling_range < 0.0 AS out_of_control
FROM rr JOIN st USING (panel_id)
WHERE st.n >= 5 AND rr.rolling_range IS NOT NULL
