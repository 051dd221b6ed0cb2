-- Scaler moments: mean and population variance of the per-patient means.
WITH m AS (
  SELECT No,
         avg(CASE WHEN isnan(T) THEN NULL ELSE T END) AS T,
         avg(CASE WHEN isnan(P) THEN NULL ELSE P END) AS P,
         avg(CASE WHEN isnan(R) THEN NULL ELSE R END) AS R,
         avg(CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END) AS NBPS,
         avg(CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END) AS NBPD
  FROM cohort_vitals WHERE No IS NOT NULL GROUP BY No),
l AS (
  SELECT 'T' AS feature, T AS v FROM m UNION ALL SELECT 'P', P FROM m UNION ALL SELECT 'R', R FROM m
  UNION ALL SELECT 'NBPS', NBPS FROM m UNION ALL SELECT 'NBPD', NBPD FROM m)
SELECT feature, count(v) AS n_patients, avg(v) AS mean, var_pop(v) AS var_pop, sqrt(var_pop(v)) AS sd
FROM l GROUP BY feature
