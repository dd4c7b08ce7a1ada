WITH reading AS (
    SELECT panel_id, "timestamp", site_id, panel_type, panel_age_months, panel_temperature_c, irradiance_w_m2, received_at,
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
failure AS (
    SELECT * FROM failure_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
f AS (SELECT event_id, panel_id, failure_date, repair_date, nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s ]+|[\s ]+$', '', 'g')), '[\s \-]+', '_', 'g'), '') AS failure_type
      FROM failure WHERE failure_date IS NOT NULL AND repair_date >= failure_date),
d AS (SELECT panel_id, "timestamp"::DATE AS day, sum(efficiency_percent) AS total, count(*) AS n
      FROM reading WHERE irradiance_w_m2 > 100 AND efficiency_percent IS NOT NULL GROUP BY ALL),
m AS (
    SELECT f.event_id, f.failure_type,
           sum(total) FILTER (day < failure_date) / sum(n) FILTER (day < failure_date) AS b,
           sum(total) FILTER (day > repair_date) / sum(n) FILTER (day > repair_date) AS a
    FROM f LEFT JOIN d ON d.panel_id = f.panel_id
        AND (day BETWEEN failure_date - 30 AND failure_date - 1 OR day BETWEEN repair_date + 1 AND repair_date + 30)
    GROUP BY f.event_id, f.failure_type
),
c AS (SELECT failure_type, CASE WHEN a IS NOT NULL THEN b END AS b, CASE WHEN b IS NOT NULL THEN a END AS a, a - b AS change FROM m)
SELECT failure_type, count(*) AS failures, count(change) AS compared, avg(b) AS mean_before, avg(a) AS mean_after, avg(change) AS mean_change,
       CASE WHEN min(change) < max(change) THEN avg(change) / (stddev_samp(change) / sqrt(count(change))) END AS t_statistic
FROM c GROUP BY failure_type
