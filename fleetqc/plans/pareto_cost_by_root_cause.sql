WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
t AS (SELECT nullif(lower(regexp_replace(root_cause, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS root_cause, repair_cost_usd FROM cf),
c AS (SELECT root_cause, count(*) AS failure_count, coalesce(sum(repair_cost_usd), 0.0) AS total_cost
      FROM t WHERE root_cause IS NOT NULL GROUP BY root_cause),
r AS (SELECT root_cause, failure_count, total_cost,
             CAST(row_number() OVER (ORDER BY total_cost DESC, root_cause ASC) AS INT) AS rank,
             sum(total_cost) OVER (ORDER BY total_cost DESC, root_cause ASC ROWS UNBOUNDED PRECEDING) AS cumulative_cost,
             sum(total_cost) OVER () AS total FROM c)
SELECT root_cause, failure_count, total_cost, rank, cumulative_cost,
       CASE WHEN total = 0 THEN NULL ELSE 100.0 * cumulative_cost / total END AS cumulative_pct FROM r
