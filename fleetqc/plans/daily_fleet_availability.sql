WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
reg AS (SELECT DISTINCT * FROM panel_registry),
grid AS (
    SELECT s.site_id, CAST(g.d AS DATE) AS day
    FROM (SELECT DISTINCT site_id FROM sites) s, range(DATE '2023-01-01', DATE '2024-01-01', INTERVAL 1 DAY) AS g(d)
),
svc AS (
    SELECT g.site_id, g.day,
           (SELECT count(*) FROM reg r
            WHERE r.site_id = g.site_id AND r.installation_date IS NOT NULL AND r.installation_date <= g.day
              AND (r.decommissioned_date IS NULL OR r.decommissioned_date > g.day)) AS n
    FROM grid g
),
f AS (
    SELECT site_id, CAST(failure_date AS TIMESTAMP) AS t0,
           CAST(failure_date AS TIMESTAMP) + to_microseconds(CAST(downtime_hours * 3600000000 AS BIGINT)) AS t1
    FROM cf WHERE failure_date IS NOT NULL AND downtime_hours > 0
),
lost AS (
    SELECT g.site_id, g.day,
           sum(greatest(0, date_diff('microsecond', greatest(f.t0, CAST(g.day AS TIMESTAMP)),
                                     least(f.t1, CAST(g.day AS TIMESTAMP) + INTERVAL 1 DAY)))) / 3.6e9 AS h
    FROM grid g JOIN f ON f.site_id = g.site_id
         AND f.t0 < CAST(g.day AS TIMESTAMP) + INTERVAL 1 DAY AND f.t1 > CAST(g.day AS TIMESTAMP)
    GROUP BY g.site_id, g.day
)
SELECT g.site_id, g.day, CAST(svc.n AS BIGINT) AS panels_in_service, coalesce(lost.h, 0.0) AS lost_hours,
       CASE WHEN svc.n > 0 THEN 100.0 * (1 - coalesce(lost.h, 0.0) / (24.0 * svc.n)) END AS availability_pct
FROM grid g JOIN svc USING (site_id, day) LEFT JOIN lost USING (site_id, day)
