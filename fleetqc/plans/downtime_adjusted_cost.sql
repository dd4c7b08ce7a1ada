WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
)
SELECT event_id, failure_type, severity_level, repair_cost_usd * (1 + downtime_hours / 100.0) AS adjusted_cost
FROM cf WHERE repair_cost_usd > 0 AND repair_cost_usd < 10000 AND downtime_hours > 0 AND downtime_hours < 500
