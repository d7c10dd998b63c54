-- Seven temperature statistics and the temperature-hardness correlation,
-- written from their definitions (population deviation; skewness and
-- kurtosis divide by (n-1) sigma^k and keep the 3).
WITH v AS (
  SELECT temperature AS x FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), m AS (
  SELECT count(*) AS n, avg(x) AS mu FROM v
), c AS (
  SELECT m.n, m.mu,
         sum(power(x - m.mu, 2)) AS s2, sum(power(x - m.mu, 3)) AS s3, sum(power(x - m.mu, 4)) AS s4,
         min(x) AS mn, max(x) AS mx
  FROM v, m GROUP BY m.n, m.mu
), p AS (
  SELECT temperature AS a, hardness AS b FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
    AND hardness IS NOT NULL AND NOT isnan(hardness)
), pc AS (
  SELECT CASE WHEN stddev_pop(a) > 0 AND stddev_pop(b) > 0
              THEN covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)) END AS r
  FROM p
)
SELECT CAST(m.n AS BIGINT) AS n, c.mn AS min_temperature, c.mu AS mean_temperature,
       c.mx AS max_temperature, sqrt(c.s2 / c.n) AS stddev_temperature,
       CASE WHEN c.s2 > 0 AND c.n > 1 THEN c.s3 / ((c.n - 1) * power(sqrt(c.s2 / c.n), 3)) END
         AS skewness_temperature,
       CASE WHEN c.s2 > 0 AND c.n > 1 THEN c.s4 / ((c.n - 1) * power(c.s2 / c.n, 2)) END
         AS kurtosis_temperature,
       pc.r AS correlation_temperature_hardness
FROM m LEFT JOIN c ON TRUE, pc
