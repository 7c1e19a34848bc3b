-- Genes with at most 10,000 bases between them on one contig of one genome.
WITH named AS (
  SELECT *, regexp_replace(regexp_replace(regexp_replace(
           trim(coalesce(gene_symbol, element_symbol), ' ' || chr(9) || chr(13) || chr(10)),
           '[^\p{L}\p{N}_]', '_', 'g'), '_+', '_', 'g'), '^_|_$', '', 'g') AS gene
  FROM gene_hits WHERE coalesce(element_type, type) IS NULL OR coalesce(element_type, type) IN ('AMR', 'POINT')
), hits AS (
  SELECT DISTINCT assembly_accession AS genome, contig_id, gene, least(start, stop) AS lo, greatest(start, stop) AS hi
  FROM named WHERE gene <> ''
), linked AS (
  SELECT a.gene AS gene_a, b.gene AS gene_b, count(DISTINCT a.genome) AS n_linked
  FROM hits a JOIN hits b ON a.genome = b.genome AND a.contig_id = b.contig_id AND a.gene < b.gene
       AND greatest(a.lo, b.lo) - least(a.hi, b.hi) <= 10000
  GROUP BY ALL
), carried AS (
  SELECT DISTINCT genome, gene FROM hits
), both_genes AS (
  SELECT a.gene AS gene_a, b.gene AS gene_b, count(*) AS n_both FROM carried a JOIN carried b ON a.genome = b.genome AND a.gene < b.gene GROUP BY ALL
)
SELECT gene_a, gene_b, n_linked, n_both, n_linked / n_both AS share FROM linked JOIN both_genes USING (gene_a, gene_b)
