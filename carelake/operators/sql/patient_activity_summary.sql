-- Per patient: visits, first and last visit, readmissions, charged and outstanding money.
WITH visits AS (
    SELECT id, patient, CASE WHEN regexp_full_match(trim(start), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(start), 'Z'), 'T', ' ') AS TIMESTAMP) END AS ts
    FROM stg_encounters WHERE id IS NOT NULL AND patient IS NOT NULL
), ordered AS (
    SELECT patient, ts,
           date_diff('day', CAST(lag(ts) OVER (PARTITION BY patient ORDER BY ts, id) AS DATE),
                     CAST(ts AS DATE)) AS gap
    FROM visits WHERE ts IS NOT NULL
), per_visit AS (
    SELECT patient, count(*) AS n, min(ts) AS first_visit, max(ts) AS last_visit,
           sum(CASE WHEN gap <= 30 THEN 1 ELSE 0 END) AS r
    FROM ordered GROUP BY patient
), per_ledger AS (
    SELECT patientid AS patient,
           sum(CASE WHEN upper(trim(type)) = 'CHARGE' THEN CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END END) AS charged,
           sum(CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END) AS outstanding
    FROM stg_claims_transactions WHERE patientid IS NOT NULL GROUP BY patientid
)
SELECT coalesce(v.patient, l.patient) AS patient_key, CAST(coalesce(v.n, 0) AS BIGINT) AS visits,
       v.first_visit, v.last_visit, CAST(coalesce(v.r, 0) AS BIGINT) AS readmissions,
       CAST(coalesce(l.charged, 0) AS DECIMAL(28, 2)) AS charged,
       CAST(coalesce(l.outstanding, 0) AS DECIMAL(28, 2)) AS outstanding
FROM per_visit v FULL OUTER JOIN per_ledger l ON l.patient = v.patient
