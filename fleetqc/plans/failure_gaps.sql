WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
)
SELECT panel_id, event_id, failure_date,
       24.0 * (failure_date - lag(failure_date) OVER (PARTITION BY panel_id ORDER BY failure_date, event_id)) AS gap_hours
FROM cf WHERE failure_date IS NOT NULL
