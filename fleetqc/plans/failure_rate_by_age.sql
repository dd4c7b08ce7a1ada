WITH cur AS (
    SELECT * FROM failure_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
p AS (SELECT DISTINCT panel_id, installation_date AS inst, greatest(installation_date, DATE '2021-01-01') AS a,
             least(coalesce(decommissioned_date, DATE '2024-01-01'), DATE '2024-01-01') AS b
      FROM panel_registry WHERE installation_date IS NOT NULL),
d AS (SELECT floor((day::DATE - inst) / 365.25)::INT AS age_years, count(*) AS days
      FROM (SELECT inst, unnest(generate_series(a, b - 1, INTERVAL 1 DAY)) AS day FROM p WHERE a < b) GROUP BY 1),
f AS (SELECT floor((failure_date - inst) / 365.25)::INT AS age_years, count(*) AS failures
      FROM cur JOIN p USING (panel_id) WHERE failure_date >= a AND failure_date < b GROUP BY 1)
SELECT age_years, days / 365.25 AS panel_years, coalesce(failures, 0) AS failures, coalesce(failures, 0) / (days / 365.25) AS failures_per_panel_year
FROM d LEFT JOIN f USING (age_years)
