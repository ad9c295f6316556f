-- Claimed encounters where billed differs from insurer paid plus patient responsibility.
WITH claimed AS (
    SELECT DISTINCT id, CASE WHEN regexp_full_match(trim(total_claim_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(total_claim_cost) AS DECIMAL(18, 2)) END AS billed, CASE WHEN regexp_full_match(trim(payer_coverage), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(payer_coverage) AS DECIMAL(18, 2)) END AS insurer
    FROM stg_encounters e
    WHERE id IS NOT NULL AND EXISTS (SELECT 1 FROM stg_claims c WHERE c.appointmentid = e.id)
), per_claim AS (
    SELECT appointmentid, id, max(CASE WHEN regexp_full_match(trim(outstandingp), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstandingp) AS DECIMAL(18, 2)) END) AS owed
    FROM stg_claims WHERE appointmentid IS NOT NULL
    GROUP BY appointmentid, id
), owed AS (
    SELECT appointmentid, sum(owed) AS owed FROM per_claim GROUP BY appointmentid
), paid AS (
    SELECT appointmentid, sum(CASE WHEN regexp_full_match(trim(paymentin), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(paymentin) AS DECIMAL(18, 2)) END) AS paid
    FROM stg_claims_transactions
    WHERE upper(trim(type)) = 'PAYMENT' AND upper(trim(method)) IN ('COPAY', 'CASH', 'CHECK', 'CC')
    GROUP BY appointmentid
), parts AS (
    SELECT c.id, coalesce(c.billed, 0) AS billed, coalesce(c.insurer, 0) AS insurer,
           coalesce(o.owed, 0) + coalesce(p.paid, 0) AS patient
    FROM claimed c
    LEFT JOIN owed o ON o.appointmentid = c.id
    LEFT JOIN paid p ON p.appointmentid = c.id
)
SELECT id AS encounter_id, CAST(billed AS DECIMAL(18, 2)) AS billed_amount,
       CAST(insurer AS DECIMAL(18, 2)) AS insurer_paid,
       CAST(patient AS DECIMAL(28, 2)) AS patient_responsibility,
       CAST(billed - insurer - patient AS DECIMAL(28, 2)) AS difference
FROM parts
WHERE billed - insurer - patient <> 0
