WITH reg AS (SELECT DISTINCT * FROM panel_registry)
SELECT panel_id, installation_date, greatest(0.0, (DATE '2024-01-01' - installation_date) / 30.44) AS age_months
FROM reg WHERE installation_date IS NOT NULL
