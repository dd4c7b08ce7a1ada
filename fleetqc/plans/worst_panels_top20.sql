WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
p AS (SELECT panel_id, count(*) AS failure_count, coalesce(sum(repair_cost_usd), 0.0) AS total_cost, CASE WHEN count(failure_date) >= 2
                 THEN greatest(24.0 * (max(failure_date) - min(failure_date)) / (count(failure_date) - 1), 0.1)
                 ELSE greatest(4320.0 / count(*), 0.1) END AS mtbf_hours
      FROM cf GROUP BY panel_id),
r AS (SELECT CAST(row_number() OVER (ORDER BY failure_count DESC, total_cost DESC, panel_id ASC) AS INT) AS rank, * FROM p)
SELECT rank, panel_id, failure_count, total_cost, mtbf_hours FROM r WHERE rank <= 20
