WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
)
SELECT site_id, coalesce(sum(repair_cost_usd), 0.0) AS total_cost, avg(repair_cost_usd) AS mean_cost, max(repair_cost_usd) AS max_cost
FROM cf GROUP BY site_id
