SELECT CAST(count(*) * 100 AS BIGINT) AS n FROM devices
