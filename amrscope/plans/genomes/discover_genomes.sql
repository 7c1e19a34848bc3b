-- Latest successful, non-empty .fna download per accession.
WITH ok AS (
  SELECT *, row_number() OVER (PARTITION BY assembly_accession ORDER BY logged_at DESC, fasta_path) AS rn
  FROM genome_downloads
  WHERE status = 'OK' AND fasta_path IS NOT NULL AND ends_with(fasta_path, '.fna') AND fasta_bytes > 0
)
SELECT assembly_accession, fasta_path, fasta_bytes, logged_at FROM ok WHERE rn = 1
