-- Roster patients' attributes encoded with the shared dictionary.
WITH t AS (SELECT Comorbidities FROM cohort_info
           UNION ALL SELECT Comorbidities FROM scoring_info WHERE No IN (SELECT No FROM roster WHERE No IS NOT NULL)),
cells AS (SELECT DISTINCT CASE WHEN Comorbidities = '0' THEN NULL ELSE Comorbidities END AS category FROM t),
flag AS (SELECT CAST(count(*) FILTER (WHERE category IS NULL) > 0 AS INTEGER) AS has_missing FROM cells),
codes AS (SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 + (SELECT has_missing FROM flag) AS INTEGER) AS code
          FROM cells WHERE category IS NOT NULL),
s AS (SELECT DISTINCT * FROM scoring_info WHERE No IN (SELECT No FROM roster WHERE No IS NOT NULL))
SELECT s.No, s.Gender, s.Age,
       CASE WHEN s.Comorbidities IS NULL OR s.Comorbidities = '0' THEN 0 ELSE c.code END AS Comorbidities,
       CASE WHEN s.Antibiotics IS NULL OR s.Antibiotics = '0' THEN 0 ELSE 1 END AS Antibiotics,
       CASE WHEN s.Bacteria IS NULL OR s.Bacteria = '0' THEN 0 ELSE 1 END AS Bacteria
FROM s LEFT JOIN codes c ON c.category = s.Comorbidities
