WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
s AS (SELECT panel_id, "timestamp", power_output_kw AS value FROM cur WHERE power_output_kw IS NOT NULL),
mr AS (
    SELECT *, abs(value - lag(value) OVER (PARTITION BY panel_id ORDER BY "timestamp")) AS moving_range FROM s
),
st AS (
    SELECT panel_id, count(*) AS n, avg(value) AS m, stddev_samp(value) AS sd, min(value) AS lo, max(value) AS hi,
           avg(moving_range) AS mmr
    FROM mr GROUP BY panel_id
),
lim AS (
    SELECT panel_id, n,
           CASE WHEN lo = hi THEN lo ELSE m END AS cl,
           CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd END AS std_dev,
           mmr AS mean_moving_range
    FROM st
),
lim2 AS (
    SELECT *, CASE WHEN mean_moving_range > 0 THEN mean_moving_range ELSE std_dev / 1.128 END AS spread FROM lim
),
limits AS (
    SELECT panel_id, n, cl, std_dev, mean_moving_range, cl + 2.66 * spread AS ucl, cl - 2.66 * spread AS lcl FROM lim2
),
x AS (
    SELECT mr.panel_id, mr."timestamp", mr.value, l.cl, l.std_dev, l.ucl, l.lcl,
           lag(mr.value) OVER (PARTITION BY mr.panel_id ORDER BY mr."timestamp") AS prev
    FROM mr JOIN limits l USING (panel_id)
),
f AS (
    SELECT *,
           CAST(value > cl AS INT) AS above, CAST(value < cl AS INT) AS below,
           CAST(coalesce(value > prev, false) AS INT) AS up, CAST(coalesce(value < prev, false) AS INT) AS down,
           CAST(coalesce(value > cl + 2 * std_dev OR value < cl - 2 * std_dev, false) AS INT) AS far
    FROM x
),
e AS (
    SELECT *,
           CAST(sum(above) OVER w7 = 7 OR sum(below) OVER w7 = 7 AS INT) AS end_side,
           CAST(sum(up) OVER w6 = 6 OR sum(down) OVER w6 = 6 AS INT) AS end_trend,
           CAST(count(*) OVER w3 = 3 AND sum(far) OVER w3 >= 2 AS INT) AS end_two
    FROM f
    WINDOW w7 AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
           w6 AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN 5 PRECEDING AND CURRENT ROW),
           w3 AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
),
h AS (
    SELECT panel_id, "timestamp", value,
           CAST(coalesce(value > ucl OR value < lcl, false) AS INT) AS hits_beyond,
           CAST(sum(end_side) OVER a7 AS INT) AS hits_side,
           CAST(sum(end_trend) OVER a7 AS INT) AS hits_trend,
           CAST(sum(end_two) OVER a3 AS INT) AS hits_two
    FROM e
    WINDOW a7 AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING),
           a3 AS (PARTITION BY panel_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
)
SELECT panel_id, 'beyond_limits' AS rule, CAST(sum(hits_beyond) AS BIGINT) AS hits, CAST(count(*) FILTER (WHERE hits_beyond > 0) AS BIGINT) AS points FROM h GROUP BY panel_id
UNION ALL
SELECT panel_id, 'seven_consecutive', CAST(sum(hits_side) AS BIGINT), CAST(count(*) FILTER (WHERE hits_side > 0) AS BIGINT) FROM h GROUP BY panel_id
UNION ALL
SELECT panel_id, 'trend', CAST(sum(hits_trend) AS BIGINT), CAST(count(*) FILTER (WHERE hits_trend > 0) AS BIGINT) FROM h GROUP BY panel_id
UNION ALL
SELECT panel_id, 'two_of_three', CAST(sum(hits_two) AS BIGINT), CAST(count(*) FILTER (WHERE hits_two > 0) AS BIGINT) FROM h GROUP BY panel_id
