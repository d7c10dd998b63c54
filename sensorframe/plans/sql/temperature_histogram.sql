-- Ten equal-width bins between the smallest and largest valid temperature.
WITH v AS (
  SELECT temperature AS x FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), r AS (
  SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM v HAVING count(*) > 0
), b AS (
  SELECT CAST(g.bin AS INTEGER) AS bin, r.lo, (r.hi - r.lo) / 10 AS width
  FROM r, range(10) AS g(bin)
)
SELECT b.bin, b.lo + b.bin * b.width AS lower, b.lo + (b.bin + 1) * b.width AS upper,
       CAST(count(v.x) AS BIGINT) AS count
FROM b LEFT JOIN v ON least(floor((v.x - b.lo) / b.width), 9) = b.bin
GROUP BY b.bin, b.lo, b.width
