-- Tests fanned out to every non-blank assembly of their isolate.
WITH links AS (
  SELECT DISTINCT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS assembly_accession
  FROM assembly_links
  WHERE assembly_accession IS NOT NULL
    AND trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) <> ''
)
SELECT DISTINCT a.*, links.assembly_accession
FROM ast_records a JOIN links ON a.biosample = links.biosample
