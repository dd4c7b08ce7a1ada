WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
x AS (SELECT event_id, severity_level, downtime_hours, repair_date,
             CASE severity_level WHEN 1 THEN 2.0 WHEN 2 THEN 8.0 WHEN 3 THEN 24.0 WHEN 4 THEN 72.0 WHEN 5 THEN 168.0 END AS nominal_hours,
             CAST(CAST(failure_date AS TIMESTAMP) + to_microseconds(CAST(downtime_hours * 3600000000 AS BIGINT)) AS DATE) AS expected_repair_date
      FROM cf WHERE failure_date IS NOT NULL AND downtime_hours IS NOT NULL)
SELECT event_id, severity_level, downtime_hours, nominal_hours, downtime_hours - nominal_hours AS overrun_hours, expected_repair_date,
       CASE WHEN repair_date IS NULL THEN NULL ELSE repair_date = expected_repair_date END AS date_matches
FROM x
