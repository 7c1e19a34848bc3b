-- Test count, log2 median MIC and log2 range per drug and phenotype of clean tests.
WITH norm AS (
  SELECT biosample, antibiotic,
         nullif(lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))), '') AS resistance_phenotype,
         isolation_type, testing_standard,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS measurement_sign,
         mic_mg_l, scientific_name, create_date
  FROM ast_records
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY biosample, antibiotic, resistance_phenotype
      ORDER BY create_date NULLS LAST, mic_mg_l NULLS LAST, measurement_sign NULLS LAST,
               isolation_type NULLS LAST, testing_standard NULLS LAST, scientific_name NULLS LAST) AS rn
  FROM norm
), clean AS (SELECT * FROM ranked WHERE rn = 1)
SELECT antibiotic, resistance_phenotype, count(*) AS n,
       log2(greatest(quantile_cont(mic_mg_l, 0.5), 1e-6)) AS median_log2,
       log2(greatest(min(mic_mg_l), 1e-6)) AS min_log2,
       log2(greatest(max(mic_mg_l), 1e-6)) AS max_log2
FROM clean WHERE mic_mg_l IS NOT NULL AND resistance_phenotype IS NOT NULL
GROUP BY antibiotic, resistance_phenotype
