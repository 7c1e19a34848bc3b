-- Confusion counts, clinical metrics and gates per model, drug and fold.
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
)
SELECT * FROM metrics
