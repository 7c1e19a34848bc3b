-- Dense 0/1 genome x gene matrix over all searched genomes.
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
),
genes AS (SELECT DISTINCT gene FROM pairs)
SELECT g.assembly_accession, genes.gene,
       CASE WHEN p.gene IS NULL THEN 0 ELSE 1 END AS present
FROM genomes g CROSS JOIN genes
LEFT JOIN pairs p ON p.assembly_accession = g.assembly_accession AND p.gene = genes.gene
