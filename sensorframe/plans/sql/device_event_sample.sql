-- Rows whose message id hashes below 10% of the 32-bit range (seed 42).
SELECT * FROM device_events
WHERE ('0x' || substr(md5('42:' || CAST(msg_id AS VARCHAR)), 1, 8))::UBIGINT < 0.1 * 4294967296
