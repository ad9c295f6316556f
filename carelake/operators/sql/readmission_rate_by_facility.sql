-- 30-day readmissions per facility of the returning visit.
WITH visits AS (
    SELECT id, patient, organization, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT organization, date_diff('day',
               CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id, organization NULLS FIRST) AS DATE),
               CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
), per AS (
    SELECT organization, count(*) AS n, sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS r
    FROM ordered GROUP BY organization
), names AS (SELECT id, min(name) AS name FROM stg_organizations GROUP BY id)
SELECT per.organization AS organization_key, names.name AS facility_name, CAST(n AS BIGINT) AS encounters,
       CAST(r AS BIGINT) AS readmissions, CAST(CAST(sign(r) * sign(n) * ((20000 * abs(r) + abs(n)) // (2 * abs(n))) AS DECIMAL(38, 0)) * 0.01 AS DECIMAL(18, 2)) AS rate_pct
FROM per LEFT JOIN names ON names.id = per.organization
