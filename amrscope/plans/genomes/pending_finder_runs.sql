-- Usable genomes without a cached gene-finder output, with past failures.
WITH ok AS (
  SELECT DISTINCT assembly_accession FROM genome_downloads
  WHERE status = 'OK' AND fasta_path IS NOT NULL AND ends_with(fasta_path, '.fna') AND fasta_bytes > 0
), cached AS (
  SELECT DISTINCT accession FROM finder_runs
  WHERE status IN ('done', 'cached') AND tsv_path IS NOT NULL AND n_genes IS NOT NULL
), fails AS (
  SELECT accession, count(*) FILTER (WHERE status = 'failed') AS n FROM finder_runs GROUP BY accession
)
SELECT ok.assembly_accession, coalesce(fails.n, 0) AS previous_failures
FROM ok LEFT JOIN fails ON fails.accession = ok.assembly_accession
WHERE ok.assembly_accession NOT IN (SELECT accession FROM cached)
