-- i-th valid temperature beside the i-th valid hardness, each list in
-- reading_id order.
WITH t AS (
  SELECT row_number() OVER (ORDER BY reading_id) - 1 AS pos, temperature FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature)
), h AS (
  SELECT row_number() OVER (ORDER BY reading_id) - 1 AS pos, hardness FROM washing_readings
  WHERE hardness IS NOT NULL AND NOT isnan(hardness)
)
SELECT CAST(t.pos AS BIGINT) AS pos, t.temperature, h.hardness FROM t JOIN h USING (pos)
