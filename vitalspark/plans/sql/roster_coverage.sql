-- Every distinct roster key: listing count and whether it can be scored.
SELECT r.No, count(*) AS n_listed,
       CASE WHEN r.No NOT IN (SELECT No FROM scoring_info) THEN 'no_info'
            WHEN r.No NOT IN (SELECT No FROM scoring_vitals) THEN 'no_readings'
            ELSE 'scored' END AS status
FROM roster r WHERE r.No IS NOT NULL GROUP BY r.No
