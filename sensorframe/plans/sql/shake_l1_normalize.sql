SELECT doc_id, rev,
       CASE WHEN abs(x) + abs(y) + abs(z) = 0 THEN 0.0 ELSE x / (abs(x) + abs(y) + abs(z)) END AS nx,
       CASE WHEN abs(x) + abs(y) + abs(z) = 0 THEN 0.0 ELSE y / (abs(x) + abs(y) + abs(z)) END AS ny,
       CASE WHEN abs(x) + abs(y) + abs(z) = 0 THEN 0.0 ELSE z / (abs(x) + abs(y) + abs(z)) END AS nz
FROM shake_docs
WHERE x IS NOT NULL AND NOT isnan(x) AND y IS NOT NULL AND NOT isnan(y)
  AND z IS NOT NULL AND NOT isnan(z)
