-- Zero-filled counts per drug and every observed MIC bin, with the drug's top bin.
WITH binned AS (
  SELECT biosample, antibiotic, mic_mg_l, isolation_type, resistance_phenotype,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS measurement_sign,
         CAST(round_even(log2(greatest(mic_mg_l, 1e-6))
              + CASE WHEN measurement_sign IN ('>', '>=') THEN 1 WHEN measurement_sign IN ('<', '<=') THEN -1 ELSE 0 END, 0)
              AS INTEGER) AS log2_bin
  FROM ast_records WHERE mic_mg_l IS NOT NULL
),
c AS (SELECT antibiotic, log2_bin, count(*) AS n FROM binned WHERE antibiotic IS NOT NULL GROUP BY 1, 2),
bins AS (SELECT DISTINCT log2_bin FROM c),
drugs AS (SELECT antibiotic, max(log2_bin) AS max_bin FROM c GROUP BY 1)
SELECT d.antibiotic, b.log2_bin, coalesce(c.n, 0) AS n, d.max_bin
FROM drugs d CROSS JOIN bins b
LEFT JOIN c ON c.antibiotic = d.antibiotic AND c.log2_bin = b.log2_bin
