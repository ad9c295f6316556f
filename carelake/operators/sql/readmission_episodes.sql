-- Care episodes: every visit that is not a 30-day readmission opens one.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT patient, id, ts,
           date_diff('day', CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS DATE),
                     CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(CASE WHEN gap <= 30 THEN 0 ELSE 1 END)
                  OVER (PARTITION BY patient ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS episode
    FROM ordered
)
SELECT patient AS patient_key, min({'ts': ts, 'id': id}).id AS first_encounter_id,
       min(ts) AS episode_start, max(ts) AS last_visit_start, CAST(count(*) AS BIGINT) AS visit_count
FROM numbered GROUP BY patient, episode
