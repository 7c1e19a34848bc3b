-- Distinct requested accessions with the lists and lines naming them.
WITH c AS (
  SELECT DISTINCT trim(line_text, ' ' || chr(9)) AS acc, list_name, line_no
  FROM accession_requests
)
SELECT acc AS assembly_accession, count(DISTINCT list_name) AS n_lists, count(*) AS n_lines
FROM c WHERE acc <> '' AND NOT starts_with(acc, '#')
GROUP BY acc
