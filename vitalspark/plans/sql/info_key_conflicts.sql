-- Patient numbers on more than one attribute row, and their distinct versions.
WITH t AS (
  SELECT 'cohort' AS source, No, Gender, Age, Comorbidities, Antibiotics, Bacteria, Target FROM cohort_info
  UNION ALL
  SELECT 'scoring', No, Gender, Age, Comorbidities, Antibiotics, Bacteria, NULL FROM scoring_info),
d AS (SELECT source, No, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM t) GROUP BY source, No)
SELECT t.source, t.No, count(*) AS n_rows, any_value(d.n_distinct) AS n_distinct
FROM t JOIN d ON t.source = d.source AND t.No = d.No
GROUP BY t.source, t.No HAVING count(*) > 1
