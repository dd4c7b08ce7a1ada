WITH cf AS (
    SELECT * FROM failure_events
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated_at DESC) = 1
),
g AS (SELECT site_id, count(*) AS failure_count, CASE WHEN count(failure_date) >= 2
                 THEN greatest(24.0 * (max(failure_date) - min(failure_date)) / (count(failure_date) - 1), 0.1)
                 ELSE greatest(4320.0 / count(*), 0.1) END AS mtbf,
             greatest(coalesce(avg(repair_time_hours), avg(downtime_hours), 8.0), 0.1) AS mttr
      FROM cf GROUP BY site_id)
SELECT site_id, failure_count, round_even(mtbf, 2) AS mtbf_hours, round_even(mttr, 2) AS mttr_hours,
       round_even(100.0 * mtbf / (mtbf + mttr), 2) AS availability_pct, round_even(1.0 / mtbf, 6) AS failure_rate
FROM g
