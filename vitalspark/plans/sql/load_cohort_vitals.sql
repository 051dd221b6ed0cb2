-- Cohort readings with NaN as null, rows without a patient number set aside.
SELECT No,
       CASE WHEN isnan(T) THEN NULL ELSE T END AS T, CASE WHEN isnan(P) THEN NULL ELSE P END AS P,
       CASE WHEN isnan(R) THEN NULL ELSE R END AS R, CASE WHEN isnan(NBPS) THEN NULL ELSE NBPS END AS NBPS,
       CASE WHEN isnan(NBPD) THEN NULL ELSE NBPD END AS NBPD, taken_at, received_at
FROM cohort_vitals WHERE No IS NOT NULL
