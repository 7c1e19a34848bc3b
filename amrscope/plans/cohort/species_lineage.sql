-- Species resolved to the first valid TaxID line and its four lineage ranks.
WITH tax AS (
  SELECT name, CAST(tax_id AS BIGINT) AS tax_id, lineage,
         row_number() OVER (PARTITION BY name ORDER BY line_no) AS rn
  FROM taxonomy
  WHERE regexp_full_match(tax_id, '[0-9]+')
), first_line AS (
  SELECT name, tax_id, string_split(coalesce(lineage, ''), ';') AS parts
  FROM tax WHERE rn = 1
), iso AS (
  SELECT DISTINCT biosample,
         nullif(regexp_extract(scientific_name, '^(\S+\s+\S+)', 1), '') AS species
  FROM ast_records
)
SELECT iso.biosample, iso.species, t.tax_id,
       nullif(t.parts[1], '') AS phylum, nullif(t.parts[2], '') AS tax_class,
       nullif(t.parts[3], '') AS tax_order, nullif(t.parts[4], '') AS genus
FROM iso JOIN first_line t ON iso.species = t.name
