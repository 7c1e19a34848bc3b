-- The first stage that each requested genome fails, and why.
WITH requested AS (
  SELECT DISTINCT trim(line_text, ' ' || chr(9)) AS acc FROM accession_requests
  WHERE trim(line_text, ' ' || chr(9)) <> '' AND NOT starts_with(trim(line_text, ' ' || chr(9)), '#')
), usable AS (
  SELECT DISTINCT assembly_accession AS acc FROM genome_downloads
  WHERE status = 'OK' AND ends_with(fasta_path, '.fna') AND fasta_bytes > 0
), searched AS (
  SELECT DISTINCT accession AS acc FROM finder_runs WHERE status IN ('done', 'cached') AND tsv_path IS NOT NULL AND n_genes IS NOT NULL
), tried AS (
  SELECT assembly_accession AS acc, status, row_number() OVER (PARTITION BY assembly_accession ORDER BY logged_at DESC, status) AS k FROM genome_downloads
), ran AS (
  SELECT accession AS acc, stderr, row_number() OVER (PARTITION BY accession ORDER BY finished_at DESC, run_id DESC) AS k FROM finder_runs
), links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS acc FROM assembly_links
), results AS (
  SELECT acc, antibiotic, count(DISTINCT lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10)))) AS kinds
  FROM ast_records JOIN links USING (biosample)
  WHERE lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))) IN ('resistant', 'susceptible') GROUP BY ALL
), labelled AS (
  SELECT acc, count(*) FILTER (WHERE kinds = 1) AS n_drugs FROM results GROUP BY acc
), staged AS (
  SELECT r.acc, tried.status, ran.acc AS ran, ran.stderr, labelled.n_drugs,
         CASE WHEN r.acc NOT IN (SELECT acc FROM usable) THEN 'download' WHEN r.acc NOT IN (SELECT acc FROM searched) THEN 'search'
              WHEN coalesce(labelled.n_drugs, 0) = 0 THEN 'label' END AS lost_at
  FROM requested r LEFT JOIN tried ON tried.acc = r.acc AND tried.k = 1 LEFT JOIN ran ON ran.acc = r.acc AND ran.k = 1
  LEFT JOIN labelled ON labelled.acc = r.acc
)
SELECT acc AS assembly_accession, lost_at,
       CASE lost_at WHEN 'download' THEN CASE status WHEN 'OK' THEN 'no usable file' ELSE coalesce(status, 'never tried') END
                    WHEN 'search' THEN CASE WHEN ran IS NULL THEN 'never run' ELSE stderr END
                    WHEN 'label' THEN CASE WHEN NOT EXISTS (SELECT 1 FROM links WHERE links.acc = staged.acc) THEN 'no isolate'
                                           WHEN n_drugs IS NULL THEN 'no clear test' ELSE 'conflicting tests' END END AS reason,
       coalesce(n_drugs, 0) AS n_drugs
FROM staged
