-- Gaussian kernel density (bandwidth 0.4 x sample sd) of clinical MIC bins on 300 points.
WITH binned AS (
  SELECT biosample, antibiotic, mic_mg_l, isolation_type, resistance_phenotype,
         CASE WHEN measurement_sign = '==' THEN '=' ELSE measurement_sign END AS measurement_sign,
         CAST(round_even(log2(greatest(mic_mg_l, 1e-6))
              + CASE WHEN measurement_sign IN ('>', '>=') THEN 1 WHEN measurement_sign IN ('<', '<=') THEN -1 ELSE 0 END, 0)
              AS INTEGER) AS log2_bin
  FROM ast_records WHERE mic_mg_l IS NOT NULL
),
v AS (SELECT antibiotic, log2_bin FROM binned WHERE isolation_type = 'clinical'),
d AS (
  SELECT antibiotic, count(*) AS n, stddev_samp(CAST(log2_bin AS DOUBLE)) AS sd,
         CAST(min(log2_bin) AS DOUBLE) - 1 AS lo, CAST(max(log2_bin) AS DOUBLE) + 1 AS hi
  FROM v GROUP BY antibiotic
), ok AS (SELECT *, 0.4 * sd AS h, (hi - lo) / CAST(299 AS DOUBLE) AS step FROM d WHERE n > 2 AND sd > 0),
grid AS (
  SELECT ok.antibiotic, ok.n, ok.h, CAST(i.i AS INTEGER) AS point_index,
         CASE WHEN i.i = 299 THEN ok.hi ELSE CAST(i.i AS DOUBLE) * ok.step + ok.lo END AS x
  FROM ok, range(0, 300) i(i)
)
SELECT g.antibiotic, g.point_index, g.x,
       sum(exp(-0.5 * ((g.x - v.log2_bin) / g.h) * ((g.x - v.log2_bin) / g.h)) / (g.h * sqrt(2 * pi()))) / g.n AS density
FROM grid g JOIN v ON v.antibiotic = g.antibiotic
GROUP BY g.antibiotic, g.point_index, g.x, g.n, g.h
