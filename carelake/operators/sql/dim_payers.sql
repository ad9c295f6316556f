-- The insurer dimension with typed revenue and member count.
SELECT id AS payer_key, name AS payer_name, ownership AS ownership_type, CASE WHEN regexp_full_match(trim(revenue), '-?[0-9]+([.][0-9]+)?') THEN try_cast(trim(revenue) AS DECIMAL(18, 2)) END AS revenue,
       CASE WHEN regexp_full_match(trim(unique_customers), '-?[0-9]+')
            THEN try_cast(trim(unique_customers) AS INTEGER) END AS unique_customers
FROM stg_payers
