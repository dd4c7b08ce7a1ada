WITH kinds(plain, price) AS (VALUES ('monocrystalline', 1200), ('polycrystalline', 1000), ('thinfilm', 800)),
panels AS (
    SELECT DISTINCT panel_id, rated_power_kw, rated_power_kw * price AS replacement_cost
    FROM panel_registry JOIN kinds ON plain = regexp_replace(lower(panel_type), '[\s\pZ_-]+', '', 'g')
    WHERE rated_power_kw > 0 AND (decommissioned_date IS NULL OR decommissioned_date > DATE '2023-12-31')
), repairs AS (
    SELECT panel_id, sum(repair_cost_usd) AS cost
    FROM (SELECT * FROM failure_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1)
    WHERE year(failure_date) = 2023 GROUP BY panel_id
), losses AS (
    SELECT panel_id, avg(irradiance_w_m2 / 1000 * rated_power_kw * (1 - 0.004 * (panel_temperature_c - 25)) - power_output_kw) AS lost_power_kw
    FROM (SELECT * FROM panel_performance QUALIFY row_number() OVER (PARTITION BY panel_id, timestamp ORDER BY received_at DESC) = 1)
    JOIN panels USING (panel_id)
    WHERE irradiance_w_m2 > 100 AND panel_temperature_c IS NOT NULL AND NOT isnan(power_output_kw) GROUP BY panel_id
), savings AS (
    SELECT panel_id, replacement_cost, coalesce(cost, 0) AS repair_cost, lost_power_kw, coalesce(cost, 0) + coalesce(lost_power_kw, 0) * 8 * 365 * 0.10 AS yearly_saving
    FROM panels LEFT JOIN repairs USING (panel_id) LEFT JOIN losses USING (panel_id)
)
SELECT *, CASE WHEN yearly_saving > 0 THEN replacement_cost / yearly_saving END AS payback_years FROM savings
