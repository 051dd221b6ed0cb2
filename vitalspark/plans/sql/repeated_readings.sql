-- Exact repeated reading rows per patient (null equals null, NaN equals NaN).
WITH v AS (SELECT No, T, P, R, NBPS, NBPD, taken_at, received_at, count(*) AS copies
           FROM cohort_vitals GROUP BY ALL)
SELECT No, sum(copies) AS n_rows, sum(copies) - count(*) AS n_repeats
FROM v GROUP BY No HAVING sum(copies) > count(*)
