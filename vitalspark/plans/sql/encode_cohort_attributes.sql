-- Cohort attributes as numbers: comorbidity code and presence flags.
WITH info AS (SELECT DISTINCT * FROM cohort_info),
cells AS (SELECT DISTINCT CASE WHEN Comorbidities = '0' THEN NULL ELSE Comorbidities END AS category FROM info),
flag AS (SELECT CAST(count(*) FILTER (WHERE category IS NULL) > 0 AS INTEGER) AS has_missing FROM cells),
codes AS (SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 + (SELECT has_missing FROM flag) AS INTEGER) AS code
          FROM cells WHERE category IS NOT NULL)
SELECT i.No, i.Gender, i.Age,
       CASE WHEN i.Comorbidities IS NULL OR i.Comorbidities = '0' THEN 0 ELSE c.code END AS Comorbidities,
       CASE WHEN i.Antibiotics IS NULL OR i.Antibiotics = '0' THEN 0 ELSE 1 END AS Antibiotics,
       CASE WHEN i.Bacteria IS NULL OR i.Bacteria = '0' THEN 0 ELSE 1 END AS Bacteria,
       i.Target
FROM info i LEFT JOIN codes c ON c.category = i.Comorbidities
