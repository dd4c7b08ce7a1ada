WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
)
SELECT site_id, coalesce(sum(downtime_hours * 100.0), 0.0) AS total_downtime_cost, avg(downtime_hours * 100.0) AS mean_downtime_cost
FROM cf GROUP BY site_id
