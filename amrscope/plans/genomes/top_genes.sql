-- The ten genes carried by the most genomes.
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
c AS (SELECT gene, count(*) AS n_genomes FROM pairs GROUP BY gene)
SELECT CAST(row_number() OVER (ORDER BY n_genomes DESC, gene) AS INTEGER) AS rank, gene, n_genomes
FROM c ORDER BY n_genomes DESC, gene LIMIT 10
