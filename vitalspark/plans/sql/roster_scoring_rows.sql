-- Scoring patients on the roster, once each, with an empty Target.
SELECT DISTINCT s.No, s.Gender, s.Age, s.Comorbidities, s.Antibiotics, s.Bacteria, CAST(NULL AS INTEGER) AS Target
FROM scoring_info s WHERE s.No IN (SELECT No FROM roster WHERE No IS NOT NULL)
