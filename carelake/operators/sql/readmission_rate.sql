-- Network-wide 30-day readmission rate over encounter rows with an id, a patient and a valid start.
WITH rows_ AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
), visits AS (
    SELECT * FROM rows_ WHERE ts IS NOT NULL
), gaps AS (
    SELECT date_diff('day', CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS DATE),
                     CAST(ts AS DATE)) AS gap
    FROM visits
), totals AS (
    SELECT (SELECT count(*) FROM visits) AS n,
           count(gap) AS repeats,
           sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS r
    FROM gaps
)
SELECT CAST(n AS BIGINT) AS total_encounters,
       CASE WHEN repeats > 0 THEN CAST(r AS BIGINT) END AS total_readmissions,
       CASE WHEN repeats > 0 THEN
           CAST(CAST((20000 * r + n) // (2 * n) AS DECIMAL(18, 0)) * 0.01 AS DECIMAL(18, 2))
       END AS readmission_rate_pct
FROM totals
