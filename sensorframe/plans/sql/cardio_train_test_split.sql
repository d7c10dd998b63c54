SELECT id, CASE WHEN ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::UBIGINT
                     < 0.2 * 4294967296 THEN 'test' ELSE 'train' END AS split
FROM cardio_records
