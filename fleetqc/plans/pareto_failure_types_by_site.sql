WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
t AS (SELECT site_id, nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '[\s\x{00A0}\-]+', '_', 'g'), '') AS failure_type FROM cf),
c AS (SELECT site_id, failure_type, count(*) AS failure_count FROM t WHERE failure_type IS NOT NULL GROUP BY ALL),
r AS (SELECT site_id, failure_type, failure_count,
             CAST(row_number() OVER (PARTITION BY site_id ORDER BY failure_count DESC, failure_type) AS INT) AS rank,
             CAST(sum(failure_count) OVER (PARTITION BY site_id ORDER BY failure_count DESC, failure_type ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_count,
             sum(failure_count) OVER (PARTITION BY site_id) AS total FROM c)
SELECT site_id, failure_type, failure_count, rank, cumulative_count, 100.0 * cumulative_count / total AS cumulative_pct FROM r
