WITH d AS (
  SELECT DISTINCT temperature FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
)
SELECT 'lowest' AS side, CAST(rank AS INTEGER) AS rank, temperature FROM (
  SELECT temperature, row_number() OVER (ORDER BY temperature) AS rank FROM d) WHERE rank <= 5
UNION ALL
SELECT 'highest', CAST(rank AS INTEGER), temperature FROM (
  SELECT temperature, row_number() OVER (ORDER BY temperature DESC) AS rank FROM d) WHERE rank <= 5
