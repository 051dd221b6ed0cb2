-- Training and held-out rows of the 50 splits of 10 repeats of 5 stratified folds.
WITH info AS (SELECT DISTINCT * FROM cohort_info),
m AS (
  SELECT No,
         avg(CASE WHEN isnan(T) THEN NULL ELSE T END) AS T,
         avg(CASE WHEN isnan(P) THEN NULL ELSE P END) AS P,
         avg(CASE WHEN isnan(R) THEN NULL ELSE R END) AS R,
         avg(CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END) AS NBPS,
         avg(CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END) AS NBPD
  FROM cohort_vitals WHERE No IS NOT NULL GROUP BY No),
mo AS (SELECT avg(T) mt, stddev_pop(T) st, avg(P) mp, stddev_pop(P) sp, avg(R) mr, stddev_pop(R) sr,
              avg(NBPS) ms, stddev_pop(NBPS) ss, avg(NBPD) md, stddev_pop(NBPD) sd FROM m),
complete AS (SELECT i.No, i.Target FROM info i JOIN m ON m.No = i.No
             WHERE m.T IS NOT NULL AND m.P IS NOT NULL AND m.R IS NOT NULL AND m.NBPS IS NOT NULL AND m.NBPD IS NOT NULL),
rep AS (SELECT c.No, c.Target, r.repeat FROM complete c CROSS JOIN range(10) r(repeat)),
a AS (SELECT repeat, No,
             (row_number() OVER (PARTITION BY repeat, Target
               ORDER BY md5('0:' || CAST(repeat AS VARCHAR) || ':' || CAST(No AS VARCHAR)), No) - 1) % 5 AS assigned
      FROM rep)
SELECT CAST(a.repeat AS INTEGER) AS repeat, CAST(f.fold AS INTEGER) AS fold, a.No,
       CASE WHEN a.assigned = f.fold THEN 'test' ELSE 'train' END AS role
FROM a CROSS JOIN range(5) f(fold)
