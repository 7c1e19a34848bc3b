-- ROC AUC per model, drug and fold by brute-force pair counting.
WITH src AS (
  SELECT model_name, antibiotic, fold,
         CASE WHEN count(prob_resistant) > 0 THEN 'prob_resistant' WHEN count(margin) > 0 THEN 'margin' ELSE 'y_pred' END AS score_source
  FROM predictions GROUP BY 1, 2, 3
), scored AS (
  SELECT p.model_name, p.antibiotic, p.fold, p.y_true, s.score_source,
         CASE s.score_source WHEN 'prob_resistant' THEN p.prob_resistant WHEN 'margin' THEN p.margin
              ELSE CAST(p.y_pred AS DOUBLE) END AS score
  FROM predictions p JOIN src s USING (model_name, antibiotic, fold)
), sc AS (SELECT * FROM scored WHERE score IS NOT NULL),
cnt AS (
  SELECT model_name, antibiotic, fold, score_source,
         count(*) FILTER (WHERE y_true = 1) AS n_pos, count(*) FILTER (WHERE y_true = 0) AS n_neg
  FROM sc GROUP BY 1, 2, 3, 4
), wins AS (
  SELECT a.model_name, a.antibiotic, a.fold,
         sum(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0.0 END) AS w
  FROM sc a JOIN sc b ON a.model_name = b.model_name AND a.antibiotic = b.antibiotic AND a.fold = b.fold
  WHERE a.y_true = 1 AND b.y_true = 0
  GROUP BY 1, 2, 3
), auc AS (
  SELECT cnt.model_name, cnt.antibiotic, cnt.fold, cnt.n_pos, cnt.n_neg,
         CASE WHEN cnt.n_pos > 0 AND cnt.n_neg > 0 THEN wins.w / (CAST(cnt.n_pos AS DOUBLE) * cnt.n_neg) END AS auc,
         cnt.score_source
  FROM cnt LEFT JOIN wins USING (model_name, antibiotic, fold)
)
SELECT * FROM auc
