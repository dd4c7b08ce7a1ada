WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
t AS (SELECT nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '[\s\x{00A0}\-]+', '_', 'g'), '') AS failure_type, failure_date FROM cf)
SELECT failure_type, count(*) AS failures, count(failure_date) AS dated,
       CASE WHEN count(failure_date) >= 2 THEN greatest(24.0 * (max(failure_date) - min(failure_date)) / (count(failure_date) - 1), 0.1)
            ELSE greatest(4320.0 / count(*), 0.1) END AS mtbf_hours,
       count(failure_date) < 2 AS fallback_used
FROM t WHERE failure_type IS NOT NULL GROUP BY failure_type
