-- Latest revision per document: largest number before '-', then larger text.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id
      ORDER BY CAST(split_part(rev, '-', 1) AS BIGINT) DESC, rev DESC) AS r
    FROM shake_docs) WHERE r = 1
)
SELECT class, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(class) AS BIGINT) AS n_nonnull
FROM latest GROUP BY class
