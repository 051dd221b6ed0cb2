-- Cohort rows (origin train) and roster-restricted scoring rows (origin score), repeats kept.
SELECT 'train' AS origin, No, Gender, Age, Comorbidities, Antibiotics, Bacteria, Target FROM cohort_info
UNION ALL
SELECT 'score', No, Gender, Age, Comorbidities, Antibiotics, Bacteria, CAST(NULL AS INTEGER) FROM scoring_info
WHERE No IN (SELECT No FROM roster WHERE No IS NOT NULL)
