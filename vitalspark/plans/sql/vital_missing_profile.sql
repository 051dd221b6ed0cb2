-- Nulls and NaNs per readings table and vital sign.
WITH t AS (
  SELECT 'cohort' AS source, T, P, R, NBPS, NBPD FROM cohort_vitals
  UNION ALL SELECT 'scoring', T, P, R, NBPS, NBPD FROM scoring_vitals),
l AS (
  SELECT source, 'T' AS feature, T AS v FROM t UNION ALL SELECT source, 'P', P FROM t
  UNION ALL SELECT source, 'R', R FROM t UNION ALL SELECT source, 'NBPS', NBPS FROM t
  UNION ALL SELECT source, 'NBPD', NBPD FROM t)
SELECT source, feature, count(*) AS n_rows, count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE isnan(v)) AS n_nan,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS n_value
FROM l GROUP BY source, feature
