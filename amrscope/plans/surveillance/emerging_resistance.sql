-- Resistance of each year against the three calendar years before.
WITH isolates AS (
  SELECT biosample, min(nullif(regexp_extract(scientific_name, '^(\S+\s+\S+)', 1), '')) AS species,
         min(geo_country) AS geo_country, year(min(collection_date)) AS year
  FROM ast_records GROUP BY biosample
), results AS (
  SELECT biosample, antibiotic, min(ph) AS ph
  FROM (SELECT biosample, antibiotic, lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))) AS ph FROM ast_records)
  WHERE ph IN ('resistant', 'susceptible') GROUP BY ALL HAVING count(DISTINCT ph) = 1
), yearly AS (
  SELECT species, antibiotic, geo_country, year, count(*) AS n, count(*) FILTER (WHERE ph = 'resistant') AS n_resistant
  FROM results JOIN isolates USING (biosample) WHERE species IS NOT NULL AND year IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT y.species, y.antibiotic, y.geo_country, y.year, any_value(y.n) AS n, any_value(y.n_resistant) AS r,
         coalesce(sum(p.n), 0) AS pn, coalesce(sum(p.n_resistant), 0) AS pr
  FROM yearly y LEFT JOIN yearly p ON p.species = y.species AND p.antibiotic = y.antibiotic
       AND p.geo_country IS NOT DISTINCT FROM y.geo_country AND p.year BETWEEN y.year - 3 AND y.year - 1
  GROUP BY ALL
), tested AS (
  SELECT *, CASE WHEN pn > 0 AND r + pr > 0 AND r + pr < n + pn THEN
           (r / n - pr / pn) / sqrt((r + pr) / (n + pn) * (1 - (r + pr) / (n + pn)) * (1 / n + 1 / pn)) END AS z
  FROM compared
)
SELECT species, antibiotic, geo_country, CAST(year AS INTEGER) AS year, n, r AS n_resistant, r / n AS rate, CAST(pn AS BIGINT) AS prev_n,
       CASE WHEN pn > 0 THEN pr / pn END AS prev_rate, round(z, 3) AS z, coalesce(n >= 10 AND pn >= 10 AND z >= 1.96, false) AS alert
FROM tested
