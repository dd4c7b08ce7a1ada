WITH readings AS (
    SELECT site_id, panel_type, panel_id, efficiency_percent AS v
    FROM (SELECT * FROM panel_performance QUALIFY row_number() OVER (PARTITION BY panel_id, timestamp ORDER BY received_at DESC) = 1)
    WHERE irradiance_w_m2 > 100 AND NOT isnan(efficiency_percent) AND panel_type IS NOT NULL
), means AS (
    SELECT *, avg(v) OVER () AS fleet, avg(v) OVER (PARTITION BY site_id) AS site, avg(v) OVER (PARTITION BY site_id, panel_type) AS type,
        avg(v) OVER (PARTITION BY site_id, panel_type, panel_id) AS panel
    FROM readings
), sums AS (
    SELECT 'site' AS source, count(DISTINCT site_id) AS groups, sum((site - fleet) ** 2) AS sum_of_squares FROM means
    UNION ALL SELECT 'panel_type', count(DISTINCT (site_id, panel_type)), sum((type - site) ** 2) FROM means
    UNION ALL SELECT 'panel', count(DISTINCT (site_id, panel_type, panel_id)), sum((panel - type) ** 2) FROM means
    UNION ALL SELECT 'reading', count(*), sum((v - panel) ** 2) FROM means
)
SELECT *, 100 * sum_of_squares / nullif(sum(sum_of_squares) OVER (), 0) AS share_pct FROM sums WHERE sum_of_squares IS NOT NULL
