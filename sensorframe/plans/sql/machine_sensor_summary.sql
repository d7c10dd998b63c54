-- Per-machine version of the washing summary; machines without valid
-- temperatures keep a row with n = 0.
WITH machines AS (SELECT DISTINCT machine_id FROM washing_readings),
v AS (
  SELECT machine_id, temperature AS x FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), m AS (
  SELECT machine_id, count(*) AS n, avg(x) AS mu FROM v GROUP BY machine_id
), c AS (
  SELECT v.machine_id, m.n, m.mu,
         sum(power(x - m.mu, 2)) AS s2, sum(power(x - m.mu, 3)) AS s3, sum(power(x - m.mu, 4)) AS s4,
         min(x) AS mn, max(x) AS mx
  FROM v JOIN m USING (machine_id) GROUP BY v.machine_id, m.n, m.mu
), pc AS (
  SELECT machine_id,
         CASE WHEN stddev_pop(temperature) > 0 AND stddev_pop(hardness) > 0
              THEN covar_pop(temperature, hardness) / (stddev_pop(temperature) * stddev_pop(hardness)) END AS r
  FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
    AND hardness IS NOT NULL AND NOT isnan(hardness)
  GROUP BY machine_id
)
SELECT machines.machine_id, CAST(coalesce(c.n, 0) AS BIGINT) AS n, c.mn AS min_temperature,
       c.mu AS mean_temperature, c.mx AS max_temperature, sqrt(c.s2 / c.n) AS stddev_temperature,
       CASE WHEN c.s2 > 0 AND c.n > 1 THEN c.s3 / ((c.n - 1) * power(sqrt(c.s2 / c.n), 3)) END
         AS skewness_temperature,
       CASE WHEN c.s2 > 0 AND c.n > 1 THEN c.s4 / ((c.n - 1) * power(c.s2 / c.n, 2)) END
         AS kurtosis_temperature,
       pc.r AS correlation_temperature_hardness
FROM machines LEFT JOIN c USING (machine_id) LEFT JOIN pc USING (machine_id)
