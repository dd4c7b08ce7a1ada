WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
t AS (SELECT nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '[\s\x{00A0}\-]+', '_', 'g'), '') AS failure_type, repair_cost_usd FROM cf),
c AS (SELECT failure_type, coalesce(sum(repair_cost_usd), 0.0) AS total_cost, avg(repair_cost_usd) AS mean_cost,
             count(repair_cost_usd) AS cost_count FROM t WHERE failure_type IS NOT NULL GROUP BY failure_type)
SELECT failure_type, total_cost, mean_cost, cost_count,
       CAST(row_number() OVER (ORDER BY total_cost DESC, failure_type ASC) AS INT) AS rank FROM c
