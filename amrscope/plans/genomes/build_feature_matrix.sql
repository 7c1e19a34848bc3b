-- Labelled tobraxin genomes with their kept genes and label.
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
), n_genomes AS (SELECT count(*) AS n FROM genomes),
prev AS (
  SELECT gene, count(*) AS n_present, CAST(count(*) AS DOUBLE) / (SELECT n FROM n_genomes) AS prevalence
  FROM pairs GROUP BY gene
), kept AS (
  SELECT gene FROM prev WHERE prevalence >= 0.01 AND prevalence <= 0.99
), links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS assembly_accession
  FROM assembly_links
  WHERE assembly_accession IS NOT NULL
    AND trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) <> ''
), tests AS (
  SELECT DISTINCT a.*, links.assembly_accession FROM ast_records a JOIN links ON a.biosample = links.biosample
), lab_rows AS (
  SELECT assembly_accession, create_date,
         nullif(lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))), '') AS ph
  FROM tests WHERE antibiotic = 'tobraxin'
), lab_first AS (
  SELECT *, row_number() OVER (PARTITION BY assembly_accession ORDER BY create_date NULLS LAST, ph NULLS LAST) AS rn
  FROM lab_rows
), labels AS (
  SELECT assembly_accession, CASE WHEN ph = 'resistant' THEN 1 ELSE 0 END AS y
  FROM lab_first WHERE rn = 1 AND ph IN ('resistant', 'susceptible')
), per_genome AS (
  SELECT assembly_accession, list_sort(list(gene)) AS features
  FROM pairs WHERE gene IN (SELECT gene FROM kept) GROUP BY assembly_accession
), matrix AS (
  SELECT l.assembly_accession, coalesce(p.features, CAST([] AS VARCHAR[])) AS features, CAST(l.y AS INTEGER) AS y
  FROM labels l LEFT JOIN per_genome p ON l.assembly_accession = p.assembly_accession
  WHERE l.assembly_accession IN (SELECT assembly_accession FROM genomes)
)
SELECT * FROM matrix
