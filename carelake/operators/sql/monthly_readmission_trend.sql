-- Encounters, 30-day readmissions and rate per calendar month of the visit's start.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT CAST(date_trunc('month', ts) AS DATE) AS month,
           date_diff('day', CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS DATE),
                     CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
), grouped AS (
    SELECT month, count(*) AS n, sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS r
    FROM ordered GROUP BY month
)
SELECT month, CAST(n AS BIGINT) AS encounters, CAST(r AS BIGINT) AS readmissions,
       CAST(CAST((20000 * r + n) // (2 * n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2)) AS rate_pct
FROM grouped
