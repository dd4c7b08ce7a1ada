WITH cur AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
v AS (
    SELECT panel_id, "timestamp", efficiency_percent - avg(efficiency_percent) OVER p AS c, avg(efficiency_percent) OVER p AS mean,
           count(*) OVER p AS n, min(efficiency_percent) OVER p AS lo, max(efficiency_percent) OVER p AS hi
    FROM cur WHERE irradiance_w_m2 > 100 AND efficiency_percent IS NOT NULL
    WINDOW p AS (PARTITION BY panel_id)
),
s AS (
    SELECT *, count(*) OVER b AS k, sum(c) OVER b AS total, sum(c * c) OVER (PARTITION BY panel_id) AS squares
    FROM v WHERE lo < hi
    WINDOW b AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
g AS (SELECT *, total * total * n / (k::DOUBLE * (n - k)) AS gain FROM s WHERE k > 0),
m AS (SELECT *, max(gain) OVER (PARTITION BY panel_id) AS best FROM g)
SELECT panel_id, n, "timestamp" AS change_timestamp, mean + total / k AS mean_before, mean - total / (n - k) AS mean_after,
       -total / (n - k) - total / k AS shift, 100 * gain / squares AS explained_pct
FROM m WHERE gain >= (1 - 1e-9) * best
QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY "timestamp") = 1
