-- Completed encounters whose recorded payments fall short of the claim cost.
WITH done AS (
    SELECT DISTINCT id, CASE WHEN regexp_full_match(trim(total_claim_cost), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(total_claim_cost) AS DECIMAL(18, 2)) END AS cost
    FROM stg_encounters
    WHERE id IS NOT NULL AND CASE WHEN regexp_full_match(trim(stop), '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?') THEN try_cast(replace(rtrim(trim(stop), 'Z'), 'T', ' ') AS TIMESTAMP) END IS NOT NULL
), paid AS (
    SELECT appointmentid, sum(CASE WHEN regexp_full_match(trim(paymentin), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(paymentin) AS DECIMAL(18, 2)) END) AS paid
    FROM stg_claims_transactions
    WHERE upper(trim(type)) = 'PAYMENT'
    GROUP BY appointmentid
)
SELECT d.id AS encounter_id, d.cost AS total_claim_cost,
       CAST(coalesce(p.paid, 0) AS DECIMAL(28, 2)) AS paid_amount,
       CAST(d.cost - coalesce(p.paid, 0) AS DECIMAL(28, 2)) AS payout_gap
FROM done d LEFT JOIN paid p ON p.appointmentid = d.id
WHERE d.cost - coalesce(p.paid, 0) > 0
