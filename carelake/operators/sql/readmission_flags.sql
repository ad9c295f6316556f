-- Every repeat visit flagged 1 when it starts at most 30 calendar days after the previous visit.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT id, date_diff('day', CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS DATE),
                         CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
)
SELECT id AS encounter_id, CAST(gap AS INTEGER) AS days_between_visits,
       CAST(CASE WHEN gap <= 30 THEN 1 ELSE 0 END AS INTEGER) AS is_readmission
FROM ordered WHERE gap IS NOT NULL
