-- Conflict-free aminoglycoside labels pooled per searched genome.
WITH hits AS (
  SELECT *, trim(coalesce(gene_symbol, element_symbol), ' ' || chr(9) || chr(13) || chr(10)) AS gene_raw
  FROM gene_hits
  WHERE coalesce(element_type, type) IS NULL OR coalesce(element_type, type) IN ('AMR', 'POINT')
), named AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(gene_raw, '[^\p{L}\p{N}_]', '_', 'g'), '_+', '_', 'g'),
                           '^_|_$', '', 'g') AS gene
  FROM hits
), kept_hits AS (
  SELECT * FROM named WHERE gene IS NOT NULL AND gene <> ''
), pairs AS (
  SELECT DISTINCT assembly_accession, gene FROM kept_hits
), genomes AS (
  SELECT accession AS assembly_accession FROM finder_runs
  WHERE status IN ('done', 'cached') AND tsv_path IS NOT NULL
  UNION
  SELECT assembly_accession FROM gene_hits
), links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS assembly_accession
  FROM assembly_links
  WHERE assembly_accession IS NOT NULL
    AND trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) <> ''
),
tests AS (
  SELECT DISTINCT a.*, links.assembly_accession FROM ast_records a JOIN links ON a.biosample = links.biosample
), r AS (
  SELECT assembly_accession, antibiotic,
         CASE lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10)))
              WHEN 'resistant' THEN 1 WHEN 'susceptible' THEN 0 END AS y
  FROM tests
  WHERE antibiotic IN (SELECT antibiotic FROM drug_classes WHERE antibiotic_class = 'aminoglycoside')
), g AS (
  SELECT assembly_accession, min(y) AS lo, max(y) AS hi, count(DISTINCT antibiotic) AS n_drugs,
         min(antibiotic) AS primary_drug
  FROM r WHERE y IS NOT NULL GROUP BY assembly_accession
)
SELECT assembly_accession, CAST(lo AS INTEGER) AS y, n_drugs, primary_drug
FROM g WHERE lo = hi AND assembly_accession IN (SELECT assembly_accession FROM genomes)
