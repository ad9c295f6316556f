-- 30-day readmissions per insurer ownership type of the returning visit.
WITH visits AS (
    SELECT id, patient, payer, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT payer, date_diff('day',
               CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id, payer NULLS FIRST) AS DATE),
               CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
), own AS (
    SELECT id, min(CASE WHEN upper(trim(ownership)) <> '' THEN upper(trim(ownership)) END) AS o
    FROM stg_payers GROUP BY id
), per AS (
    SELECT coalesce(own.o, 'UNKNOWN') AS ownership_type, count(*) AS n,
           sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS r
    FROM ordered LEFT JOIN own ON own.id = ordered.payer
    GROUP BY 1
)
SELECT ownership_type, CAST(n AS BIGINT) AS encounters, CAST(r AS BIGINT) AS readmissions,
       CAST(CAST(sign(r) * sign(n) * ((20000 * abs(r) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS rate_pct
FROM per
