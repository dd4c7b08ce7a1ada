WITH readings AS (
    SELECT * FROM panel_performance QUALIFY row_number() OVER (PARTITION BY panel_id, timestamp ORDER BY received_at DESC) = 1
), kinds(plain, kind) AS (
    VALUES ('monocrystalline', 'monocrystalline'), ('polycrystalline', 'polycrystalline'), ('thinfilm', 'thin_film')
), reported AS (
    SELECT panel_id, site_id, kind AS panel_type, installation_date
    FROM readings LEFT JOIN kinds ON plain = regexp_replace(lower(panel_type), '[\s\pZ_-]+', '', 'g')
), site AS (
    SELECT panel_id, site_id FROM reported WHERE site_id IS NOT NULL GROUP BY panel_id, site_id
    QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY count(*) DESC, site_id) = 1
), type AS (
    SELECT panel_id, panel_type FROM reported WHERE panel_type IS NOT NULL GROUP BY panel_id, panel_type
    QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY count(*) DESC, panel_type) = 1
), installed AS (
    SELECT panel_id, installation_date FROM reported WHERE installation_date IS NOT NULL GROUP BY panel_id, installation_date
    QUALIFY row_number() OVER (PARTITION BY panel_id ORDER BY count(*) DESC, installation_date) = 1
), registry AS (
    SELECT DISTINCT * EXCLUDE (plain, kind) REPLACE (kind AS panel_type)
    FROM panel_registry LEFT JOIN kinds ON plain = regexp_replace(lower(panel_type), '[\s\pZ_-]+', '', 'g')
), panels AS (
    SELECT panel_id FROM registry UNION SELECT panel_id FROM readings
)
SELECT p.panel_id, r.panel_id IS NOT NULL AS registered, coalesce(r.site_id, s.site_id) AS site_id,
    coalesce(r.panel_type, t.panel_type) AS panel_type, coalesce(r.installation_date, i.installation_date) AS installation_date,
    rated_power_kw, manufacturer, serial_number, warranty_years, decommissioned_date,
    list_filter([
        CASE WHEN r.installation_date <> i.installation_date THEN 'installation_date' END,
        CASE WHEN r.panel_type <> t.panel_type THEN 'panel_type' END,
        CASE WHEN r.site_id <> s.site_id THEN 'site_id' END
    ], lambda c: c IS NOT NULL) AS conflicts
FROM panels p LEFT JOIN registry r USING (panel_id) LEFT JOIN site s USING (panel_id) LEFT JOIN type t USING (panel_id) LEFT JOIN installed i USING (panel_id)
