-- Fold of every complete labelled feature row in 10 repeats of 5 stratified folds (seed 0).
WITH info AS (SELECT DISTINCT * FROM cohort_info),
cells AS (SELECT DISTINCT CASE WHEN Comorbidities = '0' THEN NULL ELSE Comorbidities END AS category FROM info),
m AS (
  SELECT No,
         avg(CASE WHEN isnan(T) THEN NULL ELSE T END) AS T,
         avg(CASE WHEN isnan(P) THEN NULL ELSE P END) AS P,
         avg(CASE WHEN isnan(R) THEN NULL ELSE R END) AS R,
         avg(CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END) AS NBPS,
         avg(CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END) AS NBPD
  FROM cohort_vitals WHERE No IS NOT NULL GROUP BY No),
complete AS (SELECT i.No, i.Target FROM info i JOIN m ON m.No = i.No
             WHERE m.T IS NOT NULL AND m.P IS NOT NULL AND m.R IS NOT NULL AND m.NBPS IS NOT NULL AND m.NBPD IS NOT NULL),
rep AS (SELECT c.No, c.Target, r.repeat FROM complete c CROSS JOIN range(10) r(repeat))
SELECT CAST(repeat AS INTEGER) AS repeat, No, Target,
       CAST((row_number() OVER (PARTITION BY repeat, Target
             ORDER BY md5('0:' || CAST(repeat AS VARCHAR) || ':' || CAST(No AS VARCHAR)), No) - 1) % 5 AS INTEGER) AS fold
FROM rep
