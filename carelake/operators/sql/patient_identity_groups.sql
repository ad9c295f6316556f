-- Registrations linked transitively through a shared ssn, driver licence or passport number.
WITH RECURSIVE ids AS (
    SELECT DISTINCT id FROM stg_patients
), docs AS (
    SELECT id, 'ssn' AS kind, trim(ssn) AS v FROM stg_patients WHERE trim(ssn) <> ''
    UNION ALL SELECT id, 'drivers', trim(drivers) FROM stg_patients WHERE trim(drivers) <> ''
    UNION ALL SELECT id, 'passport', trim(passport) FROM stg_patients WHERE trim(passport) <> ''
), edges AS (
    SELECT DISTINCT a.id AS src, b.id AS dst FROM docs a JOIN docs b ON a.kind = b.kind AND a.v = b.v
    WHERE a.id <> b.id
), reach(node, other) AS (
    SELECT id, id FROM ids
    UNION
    SELECT r.node, e.dst FROM reach r JOIN edges e ON e.src = r.other
), groups AS (
    SELECT node, min(other) AS group_key FROM reach GROUP BY node
)
SELECT node AS patient_key, group_key,
       CAST(count(*) OVER (PARTITION BY group_key) AS BIGINT) AS group_size
FROM groups
