-- Hits of every genome file by header name; a genome without hits keeps a row.
WITH files AS (
  SELECT regexp_extract(file_path, '([^/]*)\.tsv$', 1) AS assembly_accession,
         list_filter(string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)), lambda x: trim(x) <> '') AS lines
  FROM finder_files
  WHERE file_path LIKE '%.tsv' AND NOT regexp_matches(file_path, '(^|/)finder_run_report[^/]*$')
), headed AS (
  SELECT assembly_accession, lines, string_split(coalesce(lines[1], ''), chr(9)) AS header FROM files
), usable AS (
  SELECT *, len(lines) > 1 AND list_has_any(header, ['Gene symbol', 'Element symbol']) AS usable FROM headed
), rows AS (
  SELECT assembly_accession, list_transform(header, lambda h: regexp_replace(h, '^(% Coverage|% Identity).*', '\1')) AS header,
         string_split(unnest(CASE WHEN usable THEN lines[2:] ELSE [''] END), chr(9)) AS fields
  FROM usable
), named AS (
  SELECT assembly_accession,
         map_from_entries(list_transform(list_filter(list_zip(header, fields), lambda x: x[1] IS NOT NULL AND x[2] NOT IN ('', 'NA')),
                                         lambda x: struct_pack(k := x[1], v := x[2]))) AS f
  FROM rows
)
SELECT assembly_accession, f['Contig id'] AS contig_id, CAST(f['Start'] AS BIGINT) AS start, CAST(f['Stop'] AS BIGINT) AS stop,
       f['Strand'] AS strand, f['Gene symbol'] AS gene_symbol, f['Element type'] AS element_type,
       f['Element subtype'] AS element_subtype, f['Element symbol'] AS element_symbol, f['Type'] AS type,
       f['Subtype'] AS subtype, f['Method'] AS method, CAST(f['% Coverage'] AS DOUBLE) AS pct_coverage,
       CAST(f['% Identity'] AS DOUBLE) AS pct_identity
FROM named
