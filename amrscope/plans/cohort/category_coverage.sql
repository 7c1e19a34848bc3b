-- Distinct isolates per species and drug class (top 10), plus species totals.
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
t AS (
  SELECT DISTINCT c.*, d.antibiotic_class FROM clean c JOIN drug_classes d ON c.antibiotic = d.antibiotic
), b AS (
  SELECT * FROM t
  WHERE (resistance_phenotype IS NULL OR resistance_phenotype <> 'not defined') AND species IS NOT NULL
), per_class AS (
  SELECT species, antibiotic_class, count(DISTINCT biosample) AS n_isolates FROM b GROUP BY 1, 2
), class_rank AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY species ORDER BY n_isolates DESC, antibiotic_class) AS INTEGER) AS rank
  FROM per_class
)
SELECT species, antibiotic_class, n_isolates, rank FROM class_rank WHERE rank <= 10
UNION ALL
SELECT species, NULL, count(DISTINCT biosample), 0 FROM b GROUP BY species
