WITH cur AS (
    SELECT * FROM failure_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
f AS (SELECT panel_id, failure_date, nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s ]+|[\s ]+$', '', 'g')), '[\s \-]+', '_', 'g'), '') AS failure_type FROM cur WHERE failure_date IS NOT NULL),
g AS (
    SELECT f.failure_type, (SELECT min(o.failure_date) FROM f o WHERE o.panel_id = f.panel_id AND o.failure_type = f.failure_type
                            AND o.failure_date > f.failure_date AND o.failure_date <= f.failure_date + 90) - f.failure_date AS gap
    FROM f WHERE failure_type IS NOT NULL AND failure_date <= DATE '2023-10-02'
)
SELECT failure_type, count(*) AS judged, count(gap) AS recurred, 100.0 * count(gap) / count(*) AS recurrence_pct, avg(gap) AS mean_days
FROM g GROUP BY failure_type
