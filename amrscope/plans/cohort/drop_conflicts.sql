-- Genome-drug resistant/susceptible labels that agree across all tests.
WITH links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS assembly_accession
  FROM assembly_links
  WHERE assembly_accession IS NOT NULL
    AND trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
t AS (
  SELECT DISTINCT a.*, links.assembly_accession FROM ast_records a JOIN links ON a.biosample = links.biosample
), p AS (
  SELECT assembly_accession, antibiotic,
         lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))) AS ph
  FROM t
)
SELECT assembly_accession, antibiotic, min(ph) AS resistance_phenotype
FROM p WHERE ph IN ('resistant', 'susceptible')
GROUP BY assembly_accession, antibiotic
HAVING count(DISTINCT ph) = 1
