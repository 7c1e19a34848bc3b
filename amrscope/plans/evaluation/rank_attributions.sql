-- Genes per drug ranked by mean absolute attribution.
WITH a AS (
  SELECT antibiotic, gene, count(*) AS n, avg(abs(attribution)) AS mean_abs, avg(attribution) AS mean,
         stddev_pop(attribution) AS std
  FROM attributions GROUP BY antibiotic, gene
)
SELECT *, CAST(row_number() OVER (PARTITION BY antibiotic ORDER BY mean_abs DESC, gene) AS INTEGER) AS rank FROM a
