-- Majority-class baseline per fold, trained on the drug's other folds.
WITH r AS (SELECT DISTINCT antibiotic, fold, assembly_accession, y_true FROM predictions),
f AS (SELECT antibiotic, fold, count(*) AS n_f, count(*) FILTER (WHERE y_true = 1) AS pos_f FROM r GROUP BY 1, 2),
t AS (
  SELECT antibiotic, fold,
         CASE WHEN sum(n_f) OVER (PARTITION BY antibiotic) - n_f = 0 THEN NULL
              ELSE CAST(sum(pos_f) OVER (PARTITION BY antibiotic) - pos_f AS DOUBLE)
                   / (sum(n_f) OVER (PARTITION BY antibiotic) - n_f) END AS prob
  FROM f
)
SELECT r.antibiotic, r.fold, r.assembly_accession, r.y_true,
       CASE WHEN t.prob > 0.5 THEN 1 ELSE 0 END AS y_pred, t.prob
FROM r JOIN t USING (antibiotic, fold)
