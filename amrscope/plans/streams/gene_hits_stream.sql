-- Presence pairs of resistance hits with their number of distinct hits.
WITH hits AS (
  SELECT *, trim(coalesce(gene_symbol, element_symbol), ' ' || chr(9) || chr(13) || chr(10)) AS gene_raw
  FROM gene_hits
  WHERE coalesce(element_type, type) IS NULL OR coalesce(element_type, type) IN ('AMR', 'POINT')
), named AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(gene_raw, '[^\p{L}\p{N}_]', '_', 'g'), '_+', '_', 'g'),
                           '^_|_$', '', 'g') AS gene
  FROM hits
)
SELECT assembly_accession, gene, count(DISTINCT (contig_id, start, stop)) AS n_hits
FROM named WHERE gene IS NOT NULL AND gene <> ''
GROUP BY assembly_accession, gene
