WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
)
SELECT site_id, CAST(date_trunc('month', failure_date) AS DATE) AS month, coalesce(sum(repair_cost_usd), 0.0) AS total_cost
FROM cf WHERE failure_date IS NOT NULL GROUP BY ALL
