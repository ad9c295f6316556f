-- Patients and share per decoded marital status.
WITH statuses AS (
    SELECT id, CASE upper(trim(marital)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
                    WHEN 'D' THEN 'Divorced' ELSE 'Unknown' END AS marital_status
    FROM stg_patients
), grouped AS (
    SELECT marital_status, count(DISTINCT id) AS n FROM statuses GROUP BY marital_status
)
SELECT marital_status, CAST(n AS BIGINT) AS patients,
       CAST(CAST((20000 * n + (SELECT count(DISTINCT id) FROM stg_patients)) // (2 * (SELECT count(DISTINCT id) FROM stg_patients)) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS share_pct
FROM grouped
