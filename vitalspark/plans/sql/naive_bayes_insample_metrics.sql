-- Naive Bayes on all ten features scored on its own training rows: accuracy, F1 and confusion counts.
WITH cells AS (SELECT DISTINCT CASE WHEN Comorbidities = '0' THEN NULL ELSE Comorbidities END AS category FROM cohort_info),
flag AS (SELECT CAST(count(*) FILTER (WHERE category IS NULL) > 0 AS INTEGER) AS has_missing FROM cells),
codes AS (SELECT category, dense_rank() OVER (ORDER BY category) - 1 + (SELECT has_missing FROM flag) AS code
          FROM cells WHERE category IS NOT NULL),
means AS (
  SELECT 'c' AS side, No,
         avg(CASE WHEN isnan(T) THEN NULL ELSE T END) AS T, avg(CASE WHEN isnan(P) THEN NULL ELSE P END) AS P,
         avg(CASE WHEN isnan(R) THEN NULL ELSE R END) AS R, avg(CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END) AS NBPS,
         avg(CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END) AS NBPD
  FROM cohort_vitals WHERE No IS NOT NULL GROUP BY No),
mo AS (SELECT avg(T) mt, stddev_pop(T) st, avg(P) mp, stddev_pop(P) sp, avg(R) mr, stddev_pop(R) sr,
              avg(NBPS) ms, stddev_pop(NBPS) ss, avg(NBPD) md, stddev_pop(NBPD) sd FROM means WHERE side = 'c'),
attrs AS (
  SELECT 'c' AS side, No, Target, Gender, Age, Comorbidities, Antibiotics, Bacteria FROM (SELECT DISTINCT * FROM cohort_info)),
f AS (
  SELECT a.side, a.No, a.Target, CAST(a.Gender AS DOUBLE) AS Gender, a.Age,
         CAST(CASE WHEN a.Comorbidities IS NULL OR a.Comorbidities = '0' THEN 0 ELSE c.code END AS DOUBLE) AS Comorbidities,
         CASE WHEN a.Antibiotics IS NULL OR a.Antibiotics = '0' THEN 0.0 ELSE 1.0 END AS Antibiotics,
         CASE WHEN a.Bacteria IS NULL OR a.Bacteria = '0' THEN 0.0 ELSE 1.0 END AS Bacteria,
         (m.T - mo.mt) / CASE WHEN mo.st = 0 THEN 1 ELSE mo.st END AS T,
         (m.P - mo.mp) / CASE WHEN mo.sp = 0 THEN 1 ELSE mo.sp END AS P,
         (m.R - mo.mr) / CASE WHEN mo.sr = 0 THEN 1 ELSE mo.sr END AS R,
         (m.NBPS - mo.ms) / CASE WHEN mo.ss = 0 THEN 1 ELSE mo.ss END AS NBPS,
         (m.NBPD - mo.md) / CASE WHEN mo.sd = 0 THEN 1 ELSE mo.sd END AS NBPD
  FROM attrs a JOIN means m ON m.No = a.No AND m.side = a.side
  LEFT JOIN codes c ON c.category = a.Comorbidities CROSS JOIN mo),
train AS (SELECT * FROM f WHERE side = 'c' AND T IS NOT NULL AND P IS NOT NULL AND R IS NOT NULL
          AND NBPS IS NOT NULL AND NBPD IS NOT NULL),
tl AS (UNPIVOT (SELECT No, Target, Gender, Age, Comorbidities, Antibiotics, Bacteria, T, P, R, NBPS, NBPD FROM train)
       ON Gender, Age, Comorbidities, Antibiotics, Bacteria, T, P, R, NBPS, NBPD INTO NAME feature VALUE x),
eps AS (SELECT 1e-9 * max(v) AS e FROM (SELECT var_pop(x) AS v FROM tl GROUP BY feature)),
n_all AS (SELECT count(*) AS n FROM train),
stats AS (SELECT Target, feature, count(*) AS n_c, avg(x) AS mean, var_pop(x) + any_value(eps.e) AS var
          FROM tl CROSS JOIN eps GROUP BY Target, feature),
score AS (SELECT No, Gender, Age, Comorbidities, Antibiotics, Bacteria, T, P, R, NBPS, NBPD FROM train),
sl AS (UNPIVOT score ON Gender, Age, Comorbidities, Antibiotics, Bacteria, T, P, R, NBPS, NBPD
       INTO NAME feature VALUE x),
post AS (
  SELECT sl.No, st.Target,
         ln(any_value(st.n_c) / any_value(n_all.n))
         + sum(-0.5 * ln(2 * pi() * st.var) - (sl.x - st.mean) * (sl.x - st.mean) / (2 * st.var)) AS s
  FROM sl JOIN stats st ON st.feature = sl.feature CROSS JOIN n_all
  GROUP BY sl.No, st.Target HAVING count(*) = 10),
pred AS (
  SELECT t.Target AS y, CASE WHEN p1.s > p0.s THEN 1 ELSE 0 END AS p
  FROM train t JOIN post p0 ON p0.No = t.No AND p0.Target = 0 JOIN post p1 ON p1.No = t.No AND p1.Target = 1)
SELECT count(*) AS n,
       (count(*) FILTER (WHERE y = p)) / count(*) AS accuracy,
       CASE WHEN 2 * count(*) FILTER (WHERE y = 1 AND p = 1) + count(*) FILTER (WHERE y <> p) = 0 THEN 0.0
            ELSE 2.0 * count(*) FILTER (WHERE y = 1 AND p = 1)
                 / (2 * count(*) FILTER (WHERE y = 1 AND p = 1) + count(*) FILTER (WHERE y <> p)) END AS f1,
       count(*) FILTER (WHERE y = 0 AND p = 0) AS tn, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
       count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 1 AND p = 1) AS tp
FROM pred
