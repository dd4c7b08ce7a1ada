WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
w AS (SELECT DISTINCT * FROM environmental_data),
c AS (
    SELECT site_id, CAST("timestamp" AS DATE) AS day,
           nullif(replace(lower(regexp_replace(weather_condition, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), ' ', '_'), '') AS condition
    FROM w
),
h AS (SELECT site_id, day, condition, count(*) AS hours FROM c WHERE condition IS NOT NULL GROUP BY ALL),
p AS (
    SELECT site_id, day, condition FROM h
    QUALIFY row_number() OVER (PARTITION BY site_id, day ORDER BY hours DESC, condition ASC) = 1
),
f AS (
    SELECT site_id, failure_date AS day,
           nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '[\s\x{00A0}\-]+', '_', 'g'), '') AS failure_type
    FROM cf WHERE failure_date IS NOT NULL
)
SELECT f.failure_type, p.condition AS weather_condition, count(*) AS failures
FROM f LEFT JOIN p ON p.site_id = f.site_id AND p.day = f.day
GROUP BY f.failure_type, p.condition
