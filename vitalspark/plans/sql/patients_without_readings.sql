-- Labelled patients without any reading.
SELECT DISTINCT No, Target FROM cohort_info
WHERE No NOT IN (SELECT No FROM cohort_vitals WHERE No IS NOT NULL)
