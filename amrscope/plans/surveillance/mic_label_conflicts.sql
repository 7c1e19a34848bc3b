-- Tests on the wrong side of the MIC bin that the fewest tests of their group contradict.
WITH norm AS (
  SELECT *, nullif(lower(trim(resistance_phenotype, ' ' || chr(9) || chr(13) || chr(10))), '') AS ph,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS sign,
         nullif(regexp_extract(scientific_name, '^(\S+\s+\S+)', 1), '') AS species
  FROM ast_records
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY biosample, antibiotic, ph
      ORDER BY create_date NULLS LAST, mic_mg_l NULLS LAST, sign NULLS LAST, isolation_type NULLS LAST,
               testing_standard NULLS LAST, scientific_name NULLS LAST) AS rn
  FROM norm
), tests AS (
  SELECT biosample, antibiotic, ph AS resistance_phenotype, species, testing_standard,
         CAST(round_even(log2(greatest(mic_mg_l, 1e-6))
              + CASE WHEN sign IN ('>', '>=') THEN 1 WHEN sign IN ('<', '<=') THEN -1 ELSE 0 END, 0) AS INTEGER) AS log2_bin
  FROM ranked WHERE rn = 1 AND ph IN ('resistant', 'susceptible') AND mic_mg_l IS NOT NULL
), groups AS (
  SELECT antibiotic, species, testing_standard FROM tests GROUP BY ALL
  HAVING count(*) >= 30 AND count(DISTINCT resistance_phenotype) = 2
), judged AS (
  SELECT g.antibiotic, g.species, g.testing_standard, c.log2_bin AS cutoff,
         count(*) FILTER (WHERE (t.resistance_phenotype = 'resistant') <> (t.log2_bin >= c.log2_bin)) AS wrong
  FROM groups g
  JOIN (SELECT DISTINCT antibiotic, species, testing_standard, log2_bin FROM tests) c ON c.antibiotic = g.antibiotic
       AND c.species IS NOT DISTINCT FROM g.species AND c.testing_standard IS NOT DISTINCT FROM g.testing_standard
  JOIN tests t ON t.antibiotic = g.antibiotic
       AND t.species IS NOT DISTINCT FROM g.species AND t.testing_standard IS NOT DISTINCT FROM g.testing_standard
  GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY antibiotic, species, testing_standard ORDER BY wrong, cutoff) AS place FROM judged
)
SELECT t.*, b.cutoff
FROM tests t JOIN best b ON b.place = 1 AND t.antibiotic = b.antibiotic
     AND t.species IS NOT DISTINCT FROM b.species AND t.testing_standard IS NOT DISTINCT FROM b.testing_standard
WHERE (t.resistance_phenotype = 'resistant') <> (t.log2_bin >= b.cutoff)
