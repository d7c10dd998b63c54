-- Hash sample of non-zero readings (md5 of '42:<reading_id>', first 8 hex
-- digits below 10% of 2^32), numbered in (ts, reading_id) order.
WITH s AS (
  SELECT ts, temperature, reading_id FROM washing_readings
  WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND temperature <> 0
    AND ts IS NOT NULL
    AND ('0x' || substr(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8))::UBIGINT
        < 0.1 * 4294967296
)
SELECT CAST(row_number() OVER (ORDER BY ts, reading_id) - 1 AS BIGINT) AS pos,
       ts, temperature, reading_id
FROM s
