WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
)
SELECT event_id, panel_id, site_id FROM cf WHERE panel_id NOT IN (SELECT panel_id FROM panel_registry WHERE panel_id IS NOT NULL)
