SELECT CAST(ordinal_position - 1 AS INTEGER) AS position, column_name AS name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string'
            WHEN 'DOUBLE' THEN 'double' WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp'
            ELSE lower(data_type) END AS data_type,
       CAST(count(*) OVER () AS INTEGER) AS n_fields,
       CAST((SELECT count(*) FROM washing_readings) AS BIGINT) AS n_rows
FROM information_schema.columns WHERE table_name = 'washing_readings'
