WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
w AS (SELECT site_id, repair_cost_usd,
             CASE nullif(lower(regexp_replace(root_cause, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') WHEN 'manufacturing_defect' THEN 0.2 WHEN 'soiling' THEN 0.8 WHEN 'aging' THEN 0.1
                  WHEN 'thermal_stress' THEN 0.4 ELSE 0.5 END AS weight FROM cf)
SELECT site_id, coalesce(sum(repair_cost_usd), 0.0) AS total_cost, coalesce(sum(repair_cost_usd * weight), 0.0) AS preventable_cost
FROM w GROUP BY site_id
