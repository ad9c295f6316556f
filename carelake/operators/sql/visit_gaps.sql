-- Every repeat visit with the previous visit's start and the calendar days between them.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters
    WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT patient, id, ts, lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS prev
    FROM visits WHERE ts IS NOT NULL
)
SELECT patient AS patient_key, id AS encounter_id, ts AS current_visit_date,
       prev AS previous_visit_date,
       CAST(date_diff('day', CAST(prev AS DATE), CAST(ts AS DATE)) AS INTEGER) AS days_between_visits
FROM ordered WHERE prev IS NOT NULL
