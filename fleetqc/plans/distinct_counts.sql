SELECT (SELECT count(DISTINCT panel_id) FROM panel_performance) AS panels,
       (SELECT count(DISTINCT site_id) FROM panel_performance) AS sites,
       (SELECT count(DISTINCT panel_id) FROM failure_events) AS affected_panels,
       (SELECT count(DISTINCT nullif(regexp_replace(lower(regexp_replace(failure_type, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')), '[\s\x{00A0}\-]+', '_', 'g'), '')) FROM failure_events) AS failure_types
