-- Every data line of every export file, its fields found by header name.
WITH files AS (
  SELECT list_filter(string_split(replace(content, chr(13) || chr(10), chr(10)), chr(10)), lambda x: trim(x) <> '') AS lines
  FROM ast_exports
), rows AS (
  SELECT string_split(lines[1], chr(9)) AS header, string_split(unnest(lines[2:]), chr(9)) AS fields FROM files
), named AS (
  SELECT map_from_entries(list_transform(list_filter(list_zip(header, fields), lambda x: x[1] IS NOT NULL AND x[2] NOT IN ('', 'NA')),
                                         lambda x: struct_pack(k := x[1], v := x[2]))) AS f
  FROM rows
)
SELECT f['#BioSample'] AS biosample, f['Antibiotic'] AS antibiotic, f['Resistance phenotype'] AS resistance_phenotype,
       f['Isolation type'] AS isolation_type, f['Testing standard'] AS testing_standard,
       f['Measurement sign'] AS measurement_sign, CAST(f['MIC (mg/L)'] AS DOUBLE) AS mic_mg_l,
       f['Scientific name'] AS scientific_name, f['Isolation source'] AS isolation_source, f['Location'] AS geo_country,
       CAST(f['Collection date'] AS DATE) AS collection_date, CAST(f['Create date'] AS TIMESTAMP) AS create_date
FROM named
