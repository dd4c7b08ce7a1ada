WITH cur AS (
    SELECT panel_id, "timestamp",
           CASE WHEN isnan(power_output_kw) THEN NULL ELSE power_output_kw END AS power_output_kw,
           CASE WHEN isnan(efficiency_percent) THEN NULL ELSE efficiency_percent END AS efficiency_percent,
           panel_temperature_c, irradiance_w_m2, panel_age_months, maintenance_flag,
           site_id, panel_type, installation_date, received_at
    FROM panel_performance
    QUALIFY row_number() OVER (PARTITION BY panel_id, "timestamp" ORDER BY received_at DESC) = 1
),
e AS (SELECT panel_id, site_id, "timestamp", efficiency_percent AS v, irradiance_w_m2 FROM cur WHERE efficiency_percent IS NOT NULL),
st AS (SELECT site_id, count(*) AS n, avg(v) AS m0, stddev_samp(v) AS sd0, min(v) AS lo, max(v) AS hi FROM e GROUP BY site_id),
m AS (SELECT site_id, n, lo, hi, CASE WHEN lo = hi THEN lo ELSE m0 END AS mean,
             CASE WHEN lo = hi AND n > 1 THEN 0.0 ELSE sd0 END AS std_dev FROM st),
ext AS (SELECT site_id, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS blo, CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS bhi FROM m),
ext2 AS (SELECT site_id, blo, (bhi - blo) / 30 AS w FROM ext),
binned AS (SELECT e.site_id, least(30, CAST(floor((e.v - x.blo) / x.w) AS INT) + 1) AS bin FROM e JOIN ext2 x USING (site_id)),
counts AS (SELECT site_id, bin, count(*) AS c FROM binned GROUP BY site_id, bin),
grid AS (SELECT site_id, blo, w, CAST(b.bin AS INT) AS bin FROM ext2, range(1, 31) AS b(bin)),
hist AS (SELECT g.site_id, g.bin, g.blo + (g.bin - 1) * g.w AS bin_start, g.blo + g.bin * g.w AS bin_end,
                CAST(coalesce(c.c, 0) AS BIGINT) AS count
         FROM grid g LEFT JOIN counts c ON g.site_id = c.site_id AND g.bin = c.bin)
SELECT site_id, bin, bin_start, bin_end, count FROM hist
