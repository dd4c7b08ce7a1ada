WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
), reg AS (SELECT DISTINCT * FROM panel_registry),
p AS (SELECT panel_id, site_id, 0.05 * greatest(0.0, (DATE '2024-01-01' - installation_date) / 365.25) AS expected
      FROM reg WHERE installation_date IS NOT NULL),
o AS (SELECT panel_id, count(*) AS observed FROM cf GROUP BY panel_id)
SELECT p.site_id, count(*) AS panels, sum(p.expected) AS expected_failures, CAST(coalesce(sum(o.observed), 0) AS BIGINT) AS observed_failures
FROM p LEFT JOIN o USING (panel_id) GROUP BY p.site_id
