-- Non-susceptible vs susceptible counts per drug and their balance.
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
c AS (
  SELECT antibiotic,
    count(*) FILTER (WHERE resistance_phenotype IN ('resistant', 'intermediate')) AS n_non_susceptible,
    count(*) FILTER (WHERE resistance_phenotype = 'susceptible') AS n_susceptible
  FROM clean WHERE resistance_phenotype IN ('resistant', 'intermediate', 'susceptible')
  GROUP BY antibiotic
), r AS (
  SELECT *, round_even(CASE WHEN greatest(n_non_susceptible, n_susceptible) = 0 THEN 0.0
      ELSE CAST(least(n_non_susceptible, n_susceptible) AS DOUBLE) / greatest(n_non_susceptible, n_susceptible) END, 3) AS ratio
  FROM c
)
SELECT *, CASE WHEN ratio >= 0.75 THEN 'balanced' WHEN ratio >= 0.5 THEN 'moderate' ELSE 'imbalanced' END AS balance
FROM r
