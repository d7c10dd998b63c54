-- Age bands [0,40), [40,45), [45,50), [50,55), [55,60), [60,65), [65,inf).
WITH c AS (
  SELECT id, CAST(floor(age / 365) AS INTEGER) AS age_year FROM cardio_records
  WHERE NOT coalesce(CASE WHEN isnan(weight) THEN NULL ELSE weight END < 38
                     OR ap_hi < 50 OR ap_hi > 300 OR ap_lo < 50 OR ap_lo > 130, false)
)
SELECT id, age_year,
       CAST(CASE WHEN age_year < 40 THEN 0 WHEN age_year < 65
                 THEN 1 + floor((age_year - 40) / 5) ELSE 6 END AS INTEGER) AS bucket
FROM c
