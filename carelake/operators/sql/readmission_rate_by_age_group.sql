-- 30-day readmissions per patient age band at the returning visit's start day.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT patient, CAST(ts AS DATE) AS day,
           date_diff('day', CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS DATE),
                     CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
), births AS (SELECT id, min(CASE WHEN regexp_matches(trim(birthdate), '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(substr(trim(birthdate), 1, 10) AS DATE) END) AS b FROM stg_patients GROUP BY id),
aged AS (
    SELECT gap, CAST(year(day) - year(b)
        - CASE WHEN month(day) < month(b) OR (month(day) = month(b) AND day(day) < day(b))
               THEN 1 ELSE 0 END AS INTEGER) AS age
    FROM ordered LEFT JOIN births ON births.id = ordered.patient
), per AS (
    SELECT CASE WHEN age IS NULL OR age < 0 THEN 'Unknown' WHEN age <= 17 THEN '0-17'
                WHEN age <= 34 THEN '18-34' WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64'
                ELSE '65+' END AS age_group,
           count(*) AS n, sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS r
    FROM aged GROUP BY 1
)
SELECT age_group, CAST(n AS BIGINT) AS encounters, CAST(r AS BIGINT) AS readmissions,
       CAST(CAST(sign(r) * sign(n) * ((20000 * abs(r) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS rate_pct
FROM per
