WITH d AS (SELECT device_id, lower(trim(device_type)) AS device_type FROM devices),
r AS (
  SELECT device_type, CAST(row_number() OVER (ORDER BY count(*) DESC, device_type) - 1 AS INTEGER)
         AS type_index
  FROM d GROUP BY device_type
)
SELECT d.device_id, d.device_type, r.type_index FROM d JOIN r USING (device_type)
