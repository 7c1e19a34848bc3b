-- Binarised aminoglycoside cohort of 'Escheria colina' under CLSI, per assembly.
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
t AS (
  SELECT DISTINCT c.*, d.antibiotic_class, links.assembly_accession
  FROM clean c
  JOIN (SELECT DISTINCT antibiotic, antibiotic_class FROM drug_classes) d ON c.antibiotic = d.antibiotic
  JOIN links ON c.biosample = links.biosample
), b AS (
  SELECT *, CASE WHEN resistance_phenotype IN ('resistant', 'intermediate') THEN 'non-susceptible'
                 WHEN resistance_phenotype = 'susceptible' THEN 'susceptible' END AS binary_class
  FROM t
  WHERE species = 'Escheria colina' AND antibiotic_class = 'aminoglycoside' AND testing_standard = 'CLSI'
)
SELECT assembly_accession, min(biosample) AS biosample, antibiotic, binary_class
FROM b WHERE binary_class IS NOT NULL
GROUP BY assembly_accession, antibiotic, binary_class
