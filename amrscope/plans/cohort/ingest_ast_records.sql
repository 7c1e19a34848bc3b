-- Clean test table: normalised phenotype, sign and species; first row per
-- (biosample, antibiotic, phenotype) by create date, MIC, sign, isolation
-- type, standard and name, NULLs last.
WITH norm AS (
  SELECT biosample, antibiotic,
         nullif(lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))), '') AS resistance_phenotype,
         isolation_type, testing_standard,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS measurement_sign,
         mic_mg_l, scientific_name,
         nullif(regexp_extract(scientific_name, '^(\S+\s+\S+)', 1), '') AS species,
         create_date
  FROM ast_records
), ranked AS (
  SELECT *, row_number() OVER (
      PARTITION BY biosample, antibiotic, resistance_phenotype
      ORDER BY create_date NULLS LAST, mic_mg_l NULLS LAST, measurement_sign NULLS LAST,
               isolation_type NULLS LAST, testing_standard NULLS LAST, scientific_name NULLS LAST) AS rn
  FROM norm
), clean AS (
  SELECT biosample, antibiotic, resistance_phenotype, isolation_type, testing_standard,
         measurement_sign, mic_mg_l, scientific_name, species, create_date
  FROM ranked WHERE rn = 1
)
SELECT * FROM clean
