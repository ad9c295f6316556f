-- Each registration row with its marital code and readable status.
SELECT id AS patient_key, marital AS marital_code,
       CASE upper(trim(marital)) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            WHEN 'D' THEN 'Divorced' ELSE 'Unknown' END AS marital_status
FROM stg_patients
