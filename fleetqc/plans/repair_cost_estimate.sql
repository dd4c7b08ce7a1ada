WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
e AS (SELECT event_id, nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '[\s\x{00A0}\-]+', '_', 'g'), '') AS failure_type, severity_level, repair_cost_usd, downtime_hours AS h FROM cf),
m AS (SELECT *, CASE failure_type WHEN 'hot_spots' THEN 250.0 WHEN 'micro_cracks' THEN 190.0 WHEN 'connector_failure' THEN 125.0
                     WHEN 'inverter_issues' THEN 900.0 WHEN 'soiling' THEN 60.0 WHEN 'corrosion' THEN 375.0
                     WHEN 'electrical_degradation' THEN 500.0 END AS materials,
                CASE severity_level WHEN 1 THEN 1.0 WHEN 2 THEN 1.2 WHEN 3 THEN 1.5 WHEN 4 THEN 2.0 WHEN 5 THEN 3.0 END AS mult FROM e),
x AS (SELECT *, CASE WHEN materials IS NULL OR mult IS NULL OR h IS NULL THEN NULL
                     ELSE greatest(50.0, (materials + 50.0 * h + 0.32 * h / 24.0) * mult) END AS estimated_cost FROM m)
SELECT event_id, failure_type, severity_level, repair_cost_usd, estimated_cost, repair_cost_usd - estimated_cost AS difference FROM x
