-- Best model per drug by mean cross-validated AUC.
WITH bm AS (
  SELECT model_name, antibiotic, fold,
         count(*) FILTER (WHERE y_true = 1 AND y_pred = 1) AS tp, count(*) FILTER (WHERE y_true = 0 AND y_pred = 0) AS tn,
         count(*) FILTER (WHERE y_true = 0 AND y_pred = 1) AS fp, count(*) FILTER (WHERE y_true = 1 AND y_pred = 0) AS fn
  FROM predictions GROUP BY model_name, antibiotic, fold
), bmd AS (
  SELECT *, CAST(tp AS DOUBLE) AS dtp, CAST(tn AS DOUBLE) AS dtn, CAST(fp AS DOUBLE) AS dfp, CAST(fn AS DOUBLE) AS dfn FROM bm
), metrics AS (
  SELECT model_name, antibiotic, fold, tp, tn, fp, fn,
    round_even(CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE dtp / (dtp + dfn) END, 4) AS sensitivity,
    round_even(CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE dtn / (dtn + dfp) END, 4) AS specificity,
    round_even(CASE WHEN dtp + dtn + dfp + dfn = 0 THEN 0.0 ELSE (dtp + dtn) / (dtp + dtn + dfp + dfn) END, 4) AS accuracy,
    round_even(((CASE WHEN 2 * dtp + dfp + dfn = 0 THEN 0.0 ELSE 2 * dtp / (2 * dtp + dfp + dfn) END)
              + (CASE WHEN 2 * dtn + dfn + dfp = 0 THEN 0.0 ELSE 2 * dtn / (2 * dtn + dfn + dfp) END)) / 2, 4) AS macro_f1,
    round_even(CASE WHEN sqrt((dtp + dfp) * (dtp + dfn) * (dtn + dfp) * (dtn + dfn)) = 0 THEN 0.0
              ELSE (dtp * dtn - dfp * dfn) / sqrt((dtp + dfp) * (dtp + dfn) * (dtn + dfp) * (dtn + dfn)) END, 4) AS mcc,
    round_even(CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE 100 * dfn / (dtp + dfn) END, 2) AS vme_pct,
    round_even(CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE 100 * dfp / (dtn + dfp) END, 2) AS me_pct,
    CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE 100 * dfn / (dtp + dfn) END <= 1.5 AS vme_pass,
    CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE 100 * dfp / (dtn + dfp) END <= 3.0 AS me_pass
  FROM bmd
), src AS (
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
), cv AS (
  SELECT m.model_name, m.antibiotic, count(*) AS n_folds,
         avg(a.auc) AS auc_mean, stddev_samp(a.auc) AS auc_sd,
         avg(macro_f1) AS macro_f1_mean, stddev_samp(macro_f1) AS macro_f1_sd,
         avg(mcc) AS mcc_mean, stddev_samp(mcc) AS mcc_sd,
         avg(sensitivity) AS sensitivity_mean, stddev_samp(sensitivity) AS sensitivity_sd,
         avg(specificity) AS specificity_mean, stddev_samp(specificity) AS specificity_sd,
         avg(vme_pct) AS vme_mean, stddev_samp(vme_pct) AS vme_sd,
         avg(me_pct) AS me_mean, stddev_samp(me_pct) AS me_sd
  FROM metrics m LEFT JOIN auc a USING (model_name, antibiotic, fold)
  GROUP BY m.model_name, m.antibiotic
), cvg AS (SELECT *, vme_mean <= 1.5 AS vme_pass, me_mean <= 3.0 AS me_pass FROM cv), r AS (
  SELECT antibiotic, model_name, auc_mean,
         row_number() OVER (PARTITION BY antibiotic ORDER BY auc_mean DESC NULLS LAST, model_name) AS rk
  FROM cvg
)
SELECT antibiotic, model_name, auc_mean FROM r WHERE rk = 1
