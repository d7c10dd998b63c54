WITH c AS (
  SELECT smoke, alco, active, cardio, ap_hi, ap_lo, cholesterol, gluc
  FROM cardio_records
  WHERE NOT coalesce(CASE WHEN isnan(weight) THEN NULL ELSE weight END < 38
                     OR ap_hi < 50 OR ap_hi > 300 OR ap_lo < 50 OR ap_lo > 130, false)
)
SELECT smoke, alco, active, CAST(count(*) AS BIGINT) AS n, avg(cardio) AS cardio_rate,
       avg(ap_hi) AS mean_ap_hi, avg(ap_lo) AS mean_ap_lo,
       avg(CASE WHEN cholesterol IS NOT NULL THEN CAST(cholesterol > 1 AS DOUBLE) END) AS share_high_cholesterol,
       avg(CASE WHEN gluc IS NOT NULL THEN CAST(gluc > 1 AS DOUBLE) END) AS share_high_gluc
FROM c GROUP BY smoke, alco, active
