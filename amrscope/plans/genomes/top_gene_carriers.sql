-- Hits, genomes and isolates behind the top tobraxin gene by mean |attribution|.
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
ranked AS (
  SELECT gene, row_number() OVER (ORDER BY avg(abs(attribution)) DESC, gene) AS rk
  FROM attributions WHERE antibiotic = 'tobraxin' GROUP BY gene
), chosen AS (SELECT gene FROM ranked WHERE rk = 1),
carriers AS (
  SELECT DISTINCT assembly_accession, contig_id, start, stop, strand, gene_symbol, element_symbol, element_type,
         type, element_subtype, subtype, method, pct_coverage, pct_identity, gene
  FROM kept_hits WHERE gene IN (SELECT gene FROM chosen)
)
SELECT c.gene,
       (SELECT count(*) FROM carriers) AS n_hits,
       (SELECT count(DISTINCT assembly_accession) FROM carriers) AS n_genomes,
       (SELECT count(DISTINCT l.biosample) FROM (SELECT DISTINCT assembly_accession FROM carriers) x
          JOIN links l ON l.assembly_accession = x.assembly_accession) AS n_isolates
FROM chosen c
