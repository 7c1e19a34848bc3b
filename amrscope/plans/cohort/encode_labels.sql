-- 0/1 tobraxin label per genome; first row per genome by create date then phenotype.
WITH links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS assembly_accession
  FROM assembly_links
  WHERE assembly_accession IS NOT NULL
    AND trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
t AS (
  SELECT DISTINCT a.*, links.assembly_accession FROM ast_records a JOIN links ON a.biosample = links.biosample
), p AS (
  SELECT assembly_accession, create_date,
         nullif(lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))), '') AS ph
  FROM t WHERE antibiotic = 'tobraxin'
), f AS (
  SELECT *, row_number() OVER (PARTITION BY assembly_accession ORDER BY create_date NULLS LAST, ph NULLS LAST) AS rn
  FROM p
)
SELECT assembly_accession, CASE WHEN ph = 'resistant' THEN 1 ELSE 0 END AS y
FROM f WHERE rn = 1 AND ph IN ('resistant', 'susceptible')
