-- Scoring patients' vital means scaled with the cohort moments.
WITH m AS (
  SELECT No,
         avg(CASE WHEN isnan(T) THEN NULL ELSE T END) AS T,
         avg(CASE WHEN isnan(P) THEN NULL ELSE P END) AS P,
         avg(CASE WHEN isnan(R) THEN NULL ELSE R END) AS R,
         avg(CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END) AS NBPS,
         avg(CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END) AS NBPD
  FROM cohort_vitals WHERE No IS NOT NULL GROUP BY No),
mo AS (SELECT avg(T) mt, stddev_pop(T) st, avg(P) mp, stddev_pop(P) sp, avg(R) mr, stddev_pop(R) sr,
              avg(NBPS) ms, stddev_pop(NBPS) ss, avg(NBPD) md, stddev_pop(NBPD) sd FROM m),
s AS (
  SELECT No,
         avg(CASE WHEN isnan(T) THEN NULL ELSE T END) AS T,
         avg(CASE WHEN isnan(P) THEN NULL ELSE P END) AS P,
         avg(CASE WHEN isnan(R) THEN NULL ELSE R END) AS R,
         avg(CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END) AS NBPS,
         avg(CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END) AS NBPD
  FROM scoring_vitals WHERE No IS NOT NULL GROUP BY No)
SELECT s.No, (s.T - mo.mt) / CASE WHEN mo.st = 0 THEN 1 ELSE mo.st END AS T,
       (s.P - mo.mp) / CASE WHEN mo.sp = 0 THEN 1 ELSE mo.sp END AS P,
       (s.R - mo.mr) / CASE WHEN mo.sr = 0 THEN 1 ELSE mo.sr END AS R,
       (s.NBPS - mo.ms) / CASE WHEN mo.ss = 0 THEN 1 ELSE mo.ss END AS NBPS,
       (s.NBPD - mo.md) / CASE WHEN mo.sd = 0 THEN 1 ELSE mo.sd END AS NBPD
FROM s CROSS JOIN mo
