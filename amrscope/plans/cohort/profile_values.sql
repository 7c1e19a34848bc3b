-- Non-null value counts of five descriptive columns per species.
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
),
b AS (SELECT * FROM clean WHERE species IS NOT NULL),
long AS (
  SELECT species, 'antibiotic' AS column_name, antibiotic AS value FROM b
  UNION ALL SELECT species, 'resistance_phenotype', resistance_phenotype FROM b
  UNION ALL SELECT species, 'isolation_type', isolation_type FROM b
  UNION ALL SELECT species, 'testing_standard', testing_standard FROM b
  UNION ALL SELECT species, 'measurement_sign', measurement_sign FROM b
)
SELECT species, column_name, value, count(*) AS n
FROM long WHERE value IS NOT NULL
GROUP BY species, column_name, value
