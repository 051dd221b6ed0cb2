-- Full-batch logistic-loss gradient at zero weights over complete labelled feature rows.
WITH info AS (SELECT DISTINCT * FROM cohort_info),
cells AS (SELECT DISTINCT CASE WHEN Comorbidities = '0' THEN NULL ELSE Comorbidities END AS category FROM info),
flag AS (SELECT CAST(count(*) FILTER (WHERE category IS NULL) > 0 AS INTEGER) AS has_missing FROM cells),
codes AS (SELECT category, dense_rank() OVER (ORDER BY category) - 1 + (SELECT has_missing FROM flag) AS code
          FROM cells WHERE category IS NOT NULL),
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
f AS (
  SELECT i.Target, i.Gender, i.Age,
         CASE WHEN i.Comorbidities IS NULL OR i.Comorbidities = '0' THEN 0 ELSE c.code END AS Comorbidities,
         CASE WHEN i.Antibiotics IS NULL OR i.Antibiotics = '0' THEN 0 ELSE 1 END AS Antibiotics,
         CASE WHEN i.Bacteria IS NULL OR i.Bacteria = '0' THEN 0 ELSE 1 END AS Bacteria,
         (m.T - mo.mt) / CASE WHEN mo.st = 0 THEN 1 ELSE mo.st END AS T,
         (m.P - mo.mp) / CASE WHEN mo.sp = 0 THEN 1 ELSE mo.sp END AS P,
         (m.R - mo.mr) / CASE WHEN mo.sr = 0 THEN 1 ELSE mo.sr END AS R,
         (m.NBPS - mo.ms) / CASE WHEN mo.ss = 0 THEN 1 ELSE mo.ss END AS NBPS,
         (m.NBPD - mo.md) / CASE WHEN mo.sd = 0 THEN 1 ELSE mo.sd END AS NBPD
  FROM info i JOIN m ON m.No = i.No LEFT JOIN codes c ON c.category = i.Comorbidities CROSS JOIN mo),
g AS (SELECT 0.5 - Target AS e, * FROM f
      WHERE T IS NOT NULL AND P IS NOT NULL AND R IS NOT NULL AND NBPS IS NOT NULL AND NBPD IS NOT NULL)
SELECT 'intercept' AS term, sum(e) AS gradient FROM g
UNION ALL SELECT 'Gender', sum(e * Gender) FROM g UNION ALL SELECT 'Age', sum(e * Age) FROM g
UNION ALL SELECT 'Comorbidities', sum(e * Comorbidities) FROM g UNION ALL SELECT 'Antibiotics', sum(e * Antibiotics) FROM g
UNION ALL SELECT 'Bacteria', sum(e * Bacteria) FROM g UNION ALL SELECT 'T', sum(e * T) FROM g
UNION ALL SELECT 'P', sum(e * P) FROM g UNION ALL SELECT 'R', sum(e * R) FROM g
UNION ALL SELECT 'NBPS', sum(e * NBPS) FROM g UNION ALL SELECT 'NBPD', sum(e * NBPD) FROM g
