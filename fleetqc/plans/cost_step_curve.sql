WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
c AS (SELECT row_number() OVER (ORDER BY failure_date, event_id) AS position, event_id, failure_date, repair_cost_usd,
             sum(coalesce(repair_cost_usd, 0.0)) OVER (ORDER BY failure_date, event_id ROWS UNBOUNDED PRECEDING) AS cumulative_cost
      FROM cf WHERE failure_date IS NOT NULL)
SELECT CAST(0 AS BIGINT) AS point, CAST(min(failure_date) AS TIMESTAMP) - INTERVAL 30 DAY AS ts, 0.0 AS cumulative_cost FROM c HAVING count(*) > 0
UNION ALL
SELECT 2 * position - 1, CAST(failure_date AS TIMESTAMP) - INTERVAL 1 HOUR, cumulative_cost - coalesce(repair_cost_usd, 0.0) FROM c
UNION ALL
SELECT 2 * position, CAST(failure_date AS TIMESTAMP), cumulative_cost FROM c
UNION ALL
SELECT 2 * count(*) + 1, CAST(max(failure_date) AS TIMESTAMP) + INTERVAL 30 DAY, max(cumulative_cost) FILTER (WHERE position = (SELECT max(position) FROM c)) FROM c HAVING count(*) > 0
