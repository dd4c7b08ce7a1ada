WITH months AS (
    SELECT DISTINCT CAST(date_trunc('month', failure_date) AS DATE) AS month FROM failure_events WHERE failure_date IS NOT NULL
), ends AS (
    SELECT CAST(unnest(generate_series(
        (SELECT min(month) FROM months), (SELECT date_trunc('month', max(updated_at)) + INTERVAL 1 MONTH FROM failure_events), INTERVAL 1 MONTH)) AS DATE) AS as_of
), known AS (
    SELECT as_of, CAST(date_trunc('month', failure_date) AS DATE) AS month, repair_cost_usd
    FROM ends JOIN failure_events ON updated_at < as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, event_id ORDER BY updated_at DESC) = 1
), found AS (
    SELECT month, as_of, count(*) AS failures, sum(repair_cost_usd) AS cost FROM known GROUP BY ALL
), grid AS (
    SELECT month, as_of, coalesce(failures, 0) AS failures, coalesce(cost, 0) AS total_cost
    FROM months JOIN ends ON as_of > month LEFT JOIN found USING (month, as_of)
)
SELECT *, 100 * total_cost / nullif(max_by(total_cost, as_of) OVER (PARTITION BY month), 0) AS final_pct FROM grid
