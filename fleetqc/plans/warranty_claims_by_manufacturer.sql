WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
reg AS (SELECT DISTINCT * FROM panel_registry),
m AS (
    SELECT r.manufacturer,
           nullif(lower(regexp_replace(r.panel_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '') AS panel_type,
           f.repair_cost_usd, f.warranty_covered,
           greatest(0.0, 1 - ((f.failure_date - r.installation_date) / 365.25) / 10.0) AS share
    FROM cf f JOIN reg r USING (panel_id)
    WHERE f.failure_date IS NOT NULL AND f.repair_cost_usd IS NOT NULL AND r.installation_date IS NOT NULL
)
SELECT manufacturer, panel_type, count(*) AS matched_failures, sum(repair_cost_usd) AS total_cost,
       sum(repair_cost_usd * share) AS warranty_exposure, avg(CAST(warranty_covered AS DOUBLE)) AS covered_share
FROM m GROUP BY manufacturer, panel_type
