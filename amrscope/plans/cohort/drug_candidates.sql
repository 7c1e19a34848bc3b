-- Cleaning funnel and suitability score per drug over clean tests with assemblies.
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
), links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS assembly_accession
  FROM assembly_links
  WHERE assembly_accession IS NOT NULL
    AND trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
t AS (SELECT DISTINCT c.*, links.assembly_accession FROM clean c JOIN links ON c.biosample = links.biosample),
f AS (
  SELECT antibiotic, assembly_accession,
    max(CASE WHEN isolation_type = 'clinical' THEN 1 ELSE 0 END) AS clin,
    max(CASE WHEN isolation_type = 'clinical' AND resistance_phenotype = 'resistant' THEN 1 ELSE 0 END) AS r,
    max(CASE WHEN isolation_type = 'clinical' AND resistance_phenotype = 'susceptible' THEN 1 ELSE 0 END) AS s,
    max(CASE WHEN isolation_type = 'clinical' AND resistance_phenotype = 'intermediate' THEN 1 ELSE 0 END) AS i,
    max(CASE WHEN isolation_type = 'clinical' AND (resistance_phenotype IS NULL OR resistance_phenotype NOT IN
        ('resistant', 'susceptible', 'intermediate')) THEN 1 ELSE 0 END) AS nd
  FROM t GROUP BY antibiotic, assembly_accession
), c AS (
  SELECT antibiotic, count(*) AS raw_total, sum(clin) AS raw_clinical, sum(r) AS raw_r, sum(s) AS raw_s,
         sum(i) AS raw_i, sum(nd) AS raw_nd,
         count(*) FILTER (WHERE r = 1 AND s = 1) AS n_conflicts,
         count(*) FILTER (WHERE r = 1 AND s = 0) AS n_r,
         count(*) FILTER (WHERE s = 1 AND r = 0) AS n_s
  FROM f GROUP BY antibiotic
), d AS (
  SELECT *, n_r + n_s AS n FROM c WHERE n_r + n_s > 0
), e AS (
  SELECT *,
    round_even(CAST(least(n_r, n_s) AS DOUBLE) / CAST(greatest(n_r, n_s) AS DOUBLE), 3) AS ratio,
    round_even(CAST(100 AS DOUBLE) * n_r / n, 1) AS prevalence_pct,
    round_even(CAST(100 AS DOUBLE) * n / raw_clinical, 1) AS retention_pct
  FROM d
)
SELECT antibiotic, raw_total, raw_clinical, raw_r, raw_s, raw_i, raw_nd, n_conflicts, n_r, n_s, n,
       retention_pct, ratio,
       CASE WHEN ratio >= 0.75 THEN 'balanced' WHEN ratio >= 0.5 THEN 'moderate'
            WHEN ratio >= 0.25 THEN 'imbalanced' ELSE 'severe' END AS balance,
       prevalence_pct,
       round_even(CAST(40 AS DOUBLE) * ratio
                  + CAST(30 AS DOUBLE) * least(log10(CAST(n AS DOUBLE)) / CAST(3 AS DOUBLE), CAST(1 AS DOUBLE))
                  + CAST(15 AS DOUBLE) * retention_pct / CAST(100 AS DOUBLE)
                  + CAST(15 AS DOUBLE) * (CAST(1 AS DOUBLE) - abs(prevalence_pct - CAST(50 AS DOUBLE)) / CAST(50 AS DOUBLE)), 1) AS score,
       (n >= 100 AND ratio >= 0.25) AS viable
FROM e
