-- Linear-interpolation quartiles, whiskers within 1.5 IQR, outlier counts.
WITH v AS (
  SELECT temperature AS x FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), q AS (
  SELECT count(*) AS n,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
  FROM v
), f AS (
  SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q
)
SELECT CAST(f.n AS BIGINT) AS n, f.q1, f.median, f.q3, f.iqr,
       (SELECT min(x) FROM v WHERE x >= f.lo) AS lower_whisker,
       (SELECT max(x) FROM v WHERE x <= f.hi) AS upper_whisker,
       CAST((SELECT count(*) FROM v WHERE x < f.lo) AS BIGINT) AS n_low,
       CAST((SELECT count(*) FROM v WHERE x > f.hi) AS BIGINT) AS n_high
FROM f
