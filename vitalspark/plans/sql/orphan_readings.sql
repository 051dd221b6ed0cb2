-- Patients with readings but no attribute row.
SELECT No, count(*) AS n_rows, min(taken_at) AS first_taken, max(taken_at) AS last_taken
FROM cohort_vitals WHERE No IS NOT NULL AND No NOT IN (SELECT No FROM cohort_info WHERE No IS NOT NULL)
GROUP BY No
