-- One comorbidity dictionary over cohort rows and roster-restricted scoring rows.
WITH t AS (SELECT Comorbidities FROM cohort_info
           UNION ALL SELECT Comorbidities FROM scoring_info WHERE No IN (SELECT No FROM roster WHERE No IS NOT NULL)),
cells AS (SELECT DISTINCT CASE WHEN Comorbidities = '0' THEN NULL ELSE Comorbidities END AS category FROM t),
flag AS (SELECT CAST(count(*) FILTER (WHERE category IS NULL) > 0 AS INTEGER) AS has_missing FROM cells)
SELECT NULL AS category, 0 AS code FROM flag WHERE has_missing = 1
UNION ALL
SELECT category, CAST(dense_rank() OVER (ORDER BY category) - 1 + (SELECT has_missing FROM flag) AS INTEGER) AS code
FROM cells WHERE category IS NOT NULL
