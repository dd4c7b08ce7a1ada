WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
m AS (SELECT site_id, CAST(date_trunc('month', failure_date) AS DATE) AS month, count(*) AS failure_count
      FROM cf WHERE failure_date IS NOT NULL GROUP BY ALL),
t AS (SELECT site_id, month,
             CAST(date_diff('month', min(month) OVER (PARTITION BY site_id), month) + 1 AS INT) AS months_elapsed,
             CAST(sum(failure_count) OVER (PARTITION BY site_id ORDER BY month ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_failures
      FROM m)
SELECT site_id, month, months_elapsed, cumulative_failures, 720.0 * months_elapsed / cumulative_failures AS mtbf_trend_hours FROM t
