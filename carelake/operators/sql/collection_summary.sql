-- Collections diagnostic per collection method and transaction type, largest balance first.
WITH lines AS (
    SELECT upper(rtrim(method)) AS mk, upper(rtrim(type)) AS tk,
           CASE WHEN regexp_full_match(trim(amount), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(amount) AS DECIMAL(18, 2)) END AS amt, CASE WHEN regexp_full_match(trim(outstanding), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(outstanding) AS DECIMAL(18, 2)) END AS os
    FROM stg_claims_transactions
    WHERE id IS NOT NULL
), grouped AS (
    SELECT mk, tk, count(*) AS line_items, sum(amt) AS gross, count(amt) AS n_amt,
           CAST(sum(amt) * 100 AS HUGEINT) AS cents, sum(os) AS os_sum
    FROM lines GROUP BY mk, tk
)
SELECT CASE WHEN mk IS NULL OR mk = '' THEN 'UNSPECIFIED / RECONCILING' ELSE mk END AS collection_method,
       CASE WHEN tk IS NULL OR tk = '' THEN 'UNSPECIFIED / RECONCILING' ELSE tk END AS transaction_type,
       CAST(line_items AS BIGINT) AS line_items,
       CAST(gross AS DECIMAL(28, 2)) AS gross_volume,
       CASE WHEN n_amt > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) * 10000 + n_amt) // (2 * n_amt))
                                          AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(22, 6)) END AS avg_line_value,
       CAST(os_sum AS DECIMAL(28, 2)) AS outstanding_balance
FROM grouped
ORDER BY outstanding_balance DESC NULLS LAST, gross_volume DESC NULLS LAST
