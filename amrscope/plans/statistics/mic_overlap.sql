-- Clinical MIC bin ranges of gentavir and tobraxin and their shared bins.
WITH binned AS (
  SELECT biosample, antibiotic, mic_mg_l, isolation_type, resistance_phenotype,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS measurement_sign,
         CAST(round_even(log2(greatest(mic_mg_l, 1e-6))
              + CASE WHEN measurement_sign IN ('>', '>=') THEN 1 WHEN measurement_sign IN ('<', '<=') THEN -1 ELSE 0 END, 0)
              AS INTEGER) AS log2_bin
  FROM ast_records WHERE mic_mg_l IS NOT NULL
),
a AS (SELECT DISTINCT log2_bin FROM binned WHERE isolation_type = 'clinical' AND antibiotic = 'gentavir'),
b AS (SELECT DISTINCT log2_bin FROM binned WHERE isolation_type = 'clinical' AND antibiotic = 'tobraxin'),
s AS (SELECT log2_bin FROM a INTERSECT SELECT log2_bin FROM b)
SELECT 'gentavir' AS antibiotic_a, 'tobraxin' AS antibiotic_b,
       (SELECT min(log2_bin) FROM a) AS min_bin_a, (SELECT max(log2_bin) FROM a) AS max_bin_a,
       (SELECT min(log2_bin) FROM b) AS min_bin_b, (SELECT max(log2_bin) FROM b) AS max_bin_b,
       coalesce((SELECT list_sort(list(log2_bin)) FROM s), CAST([] AS INTEGER[])) AS shared,
       CAST((SELECT count(*) FROM s) AS INTEGER) AS n_shared,
       (SELECT count(*) FROM s) >= 3 AS passes
