-- Two-fold MIC bin (censored values moved one bin outward) and readable label.
WITH binned AS (
  SELECT biosample, antibiotic, mic_mg_l, isolation_type, resistance_phenotype,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS measurement_sign,
         CAST(round_even(log2(greatest(mic_mg_l, 1e-6))
              + CASE WHEN measurement_sign IN ('>', '>=') THEN 1 WHEN measurement_sign IN ('<', '<=') THEN -1 ELSE 0 END, 0)
              AS INTEGER) AS log2_bin
  FROM ast_records WHERE mic_mg_l IS NOT NULL
), labelled AS (
  SELECT *, pow(2.0, log2_bin) AS v FROM binned
)
SELECT biosample, antibiotic, mic_mg_l, measurement_sign, log2_bin,
  CASE WHEN v < 1 THEN regexp_replace(CAST(CAST(round_even(v, 3) AS DECIMAL(38, 3)) AS VARCHAR), '\.?0+$', '')
       WHEN v < 10 THEN regexp_replace(CAST(CAST(round_even(v, 2) AS DECIMAL(38, 2)) AS VARCHAR), '\.?0+$', '')
       ELSE CAST(CAST(round_even(v, 0) AS DECIMAL(38, 0)) AS VARCHAR) END AS mic_label
FROM labelled
