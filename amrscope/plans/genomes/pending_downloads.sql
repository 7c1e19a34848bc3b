-- Requested accessions without a successful non-empty download.
WITH req AS (
  SELECT DISTINCT trim(line_text, ' ' || chr(9)) AS acc FROM accession_requests
), r AS (SELECT acc FROM req WHERE acc <> '' AND NOT starts_with(acc, '#')),
done AS (SELECT DISTINCT assembly_accession FROM genome_downloads WHERE status = 'OK' AND fasta_bytes > 0),
att AS (SELECT assembly_accession, count(*) AS attempts FROM genome_downloads GROUP BY 1),
last AS (
  SELECT assembly_accession, status,
         row_number() OVER (PARTITION BY assembly_accession ORDER BY logged_at DESC, status) AS rn
  FROM genome_downloads
)
SELECT r.acc AS assembly_accession, coalesce(att.attempts, 0) AS attempts, last.status AS last_status
FROM r
LEFT JOIN att ON att.assembly_accession = r.acc
LEFT JOIN last ON last.assembly_accession = r.acc AND last.rn = 1
WHERE r.acc NOT IN (SELECT assembly_accession FROM done)
