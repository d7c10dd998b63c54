-- Rows with exactly 60 non-null energies form the matrix.
WITH e AS (
  SELECT energies FROM sonar_returns
  WHERE len(energies) = 60 AND len(list_filter(energies, lambda v: v IS NULL)) = 0
)
SELECT CAST(count(*) * 60 AS BIGINT) AS n_cells, coalesce(sum(list_sum(energies)), 0.0) AS total FROM e
