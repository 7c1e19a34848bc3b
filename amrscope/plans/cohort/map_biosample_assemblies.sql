-- Current assembly per tested isolate: latest lookup, ties to the greatest
-- accession; none or blank gives 'NA'.
WITH ids AS (SELECT DISTINCT biosample FROM ast_records),
l AS (
  SELECT biosample, trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) AS acc,
         row_number() OVER (PARTITION BY biosample
             ORDER BY fetched_at DESC NULLS LAST,
                      trim(assembly_accession, ' ' || chr(9) || chr(13) || chr(10)) DESC NULLS LAST) AS rn
  FROM assembly_links
)
SELECT ids.biosample,
       CASE WHEN l.acc IS NULL OR l.acc = '' THEN 'NA' ELSE l.acc END AS assembly_accession,
       coalesce(l.acc IS NOT NULL AND l.acc <> '', false) AS found
FROM ids LEFT JOIN l ON ids.biosample = l.biosample AND l.rn = 1
