-- One-row summary of each genome's final gene-finder state.
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY accession ORDER BY finished_at DESC, run_id DESC) AS rn
  FROM finder_runs
), fin AS (SELECT * FROM f WHERE rn = 1)
SELECT count(*) AS n_genomes,
       count(*) FILTER (WHERE status = 'done') AS n_done,
       count(*) FILTER (WHERE status = 'cached') AS n_cached,
       count(*) FILTER (WHERE status = 'failed') AS n_failed,
       round_even(CAST(100 AS DOUBLE) * (count(*) FILTER (WHERE status IN ('done', 'cached'))) / count(*), 1) AS success_pct,
       coalesce(list_sort(list(accession) FILTER (WHERE status = 'failed')), CAST([] AS VARCHAR[])) AS failed,
       quantile_cont(n_genes, 0.5) FILTER (WHERE status <> 'failed') AS median_genes,
       min(n_genes) FILTER (WHERE status <> 'failed') AS min_genes,
       max(n_genes) FILTER (WHERE status <> 'failed') AS max_genes
FROM fin
