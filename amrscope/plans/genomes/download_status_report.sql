-- Counts per final download status with share and the failed accessions.
WITH f AS (
  SELECT assembly_accession, status,
         row_number() OVER (PARTITION BY assembly_accession
                            ORDER BY logged_at DESC, (status <> 'OK'), status) AS rn
  FROM genome_downloads
), fin AS (SELECT * FROM f WHERE rn = 1)
SELECT status, count(*) AS n_accessions,
       round_even(CAST(100 AS DOUBLE) * count(*) / (SELECT count(*) FROM fin), 2) AS share_pct,
       CASE WHEN status = 'OK' THEN CAST([] AS VARCHAR[])
            ELSE list_sort(list(DISTINCT assembly_accession)) END AS failed_accessions
FROM fin GROUP BY status
