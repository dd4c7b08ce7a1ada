WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
c AS (SELECT row_number() OVER (ORDER BY failure_date, event_id) AS position, event_id, failure_date, repair_cost_usd,
             sum(coalesce(repair_cost_usd, 0.0)) OVER (ORDER BY failure_date, event_id ROWS UNBOUNDED PRECEDING) AS cumulative_cost
      FROM cf WHERE failure_date IS NOT NULL)
SELECT position, event_id, failure_date, repair_cost_usd, cumulative_cost FROM c
