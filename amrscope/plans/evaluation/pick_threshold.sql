-- Operating threshold: best macro F1 meeting VME <= 1.5, else lowest VME.
WITH grid AS (
  SELECT g.model_name, g.antibiotic, CAST(k.k AS INTEGER) AS k,
         CAST(0.1 AS DOUBLE) + CAST(0.8 AS DOUBLE) * CAST(k.k AS DOUBLE) / CAST(99 AS DOUBLE) AS threshold
  FROM (SELECT DISTINCT model_name, antibiotic FROM predictions WHERE prob_resistant IS NOT NULL) g,
       range(0, 100) k(k)
), sw AS (
  SELECT g.model_name, g.antibiotic, g.k, g.threshold,
    count(*) FILTER (WHERE p.y_true = 1 AND p.prob_resistant >= g.threshold) AS tp,
    count(*) FILTER (WHERE p.y_true = 0 AND p.prob_resistant < g.threshold) AS tn,
    count(*) FILTER (WHERE p.y_true = 0 AND p.prob_resistant >= g.threshold) AS fp,
    count(*) FILTER (WHERE p.y_true = 1 AND p.prob_resistant < g.threshold) AS fn
  FROM grid g JOIN predictions p ON p.model_name = g.model_name AND p.antibiotic = g.antibiotic
  WHERE p.prob_resistant IS NOT NULL
  GROUP BY 1, 2, 3, 4
), swd AS (
  SELECT *, CAST(tp AS DOUBLE) AS dtp, CAST(tn AS DOUBLE) AS dtn, CAST(fp AS DOUBLE) AS dfp, CAST(fn AS DOUBLE) AS dfn FROM sw
), sweep AS (
  SELECT model_name, antibiotic, k, threshold, tp, tn, fp, fn,
    round_even(((CASE WHEN 2 * dtp + dfp + dfn = 0 THEN 0.0 ELSE 2 * dtp / (2 * dtp + dfp + dfn) END)
              + (CASE WHEN 2 * dtn + dfn + dfp = 0 THEN 0.0 ELSE 2 * dtn / (2 * dtn + dfn + dfp) END)) / 2, 4) AS macro_f1,
    round_even(CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE dtp / (dtp + dfn) END, 4) AS sensitivity,
    round_even(CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE dtn / (dtn + dfp) END, 4) AS specificity,
    round_even(CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE 100 * dfn / (dtp + dfn) END, 2) AS vme_pct,
    round_even(CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE 100 * dfp / (dtn + dfp) END, 2) AS me_pct,
    CASE WHEN dtp + dfn = 0 THEN 0.0 ELSE 100 * dfn / (dtp + dfn) END <= 1.5 AS vme_pass,
    CASE WHEN dtn + dfp = 0 THEN 0.0 ELSE 100 * dfp / (dtn + dfp) END <= 3.0 AS me_pass
  FROM swd
), pick AS (
  SELECT *, row_number() OVER (PARTITION BY model_name, antibiotic
      ORDER BY (vme_pct <= 1.5) DESC, CASE WHEN vme_pct <= 1.5 THEN -macro_f1 ELSE vme_pct END, threshold) AS rn
  FROM sweep
)
SELECT model_name, antibiotic, threshold, macro_f1, vme_pct, me_pct, vme_pct <= 1.5 AS met_target
FROM pick WHERE rn = 1
