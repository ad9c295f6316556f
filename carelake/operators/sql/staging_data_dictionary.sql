-- Every staging column: layout position, declared type and width, and an observed profile.
SELECT table_name, column_name, CAST(ordinal AS INTEGER) AS ordinal, data_type,
       CAST(declared_length AS INTEGER) AS declared_length, is_nullable,
       CAST(non_null_count AS BIGINT) AS non_null_count, CAST(max_length AS INTEGER) AS max_length
FROM (
    SELECT 'stg_patients' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'birthdate' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("birthdate") AS non_null_count, max(length("birthdate")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'deathdate' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("deathdate") AS non_null_count, max(length("deathdate")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'ssn' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("ssn") AS non_null_count, max(length("ssn")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'drivers' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("drivers") AS non_null_count, max(length("drivers")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'passport' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("passport") AS non_null_count, max(length("passport")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'prefix' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("prefix") AS non_null_count, max(length("prefix")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'first' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("first") AS non_null_count, max(length("first")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'last' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("last") AS non_null_count, max(length("last")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'suffix' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("suffix") AS non_null_count, max(length("suffix")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'maiden' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("maiden") AS non_null_count, max(length("maiden")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'marital' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("marital") AS non_null_count, max(length("marital")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'race' AS column_name, 13 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("race") AS non_null_count, max(length("race")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'ethnicity' AS column_name, 14 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("ethnicity") AS non_null_count, max(length("ethnicity")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'gender' AS column_name, 15 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("gender") AS non_null_count, max(length("gender")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'birthplace' AS column_name, 16 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("birthplace") AS non_null_count, max(length("birthplace")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'address' AS column_name, 17 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("address") AS non_null_count, max(length("address")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'city' AS column_name, 18 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("city") AS non_null_count, max(length("city")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'state' AS column_name, 19 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("state") AS non_null_count, max(length("state")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'county' AS column_name, 20 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("county") AS non_null_count, max(length("county")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'fips' AS column_name, 21 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("fips") AS non_null_count, max(length("fips")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'zip' AS column_name, 22 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("zip") AS non_null_count, max(length("zip")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'lat' AS column_name, 23 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("lat") AS non_null_count, max(length("lat")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'lon' AS column_name, 24 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("lon") AS non_null_count, max(length("lon")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'healthcare' AS column_name, 25 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("healthcare") AS non_null_count, max(length("healthcare")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'healthcare_coverage' AS column_name, 26 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("healthcare_coverage") AS non_null_count, max(length("healthcare_coverage")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'income' AS column_name, 27 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("income") AS non_null_count, max(length("income")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'location' AS column_name, 28 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("location") AS non_null_count, max(length("location")) AS max_length FROM stg_patients
    UNION ALL SELECT 'stg_organizations' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'name' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("name") AS non_null_count, max(length("name")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'address' AS column_name, 3 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("address") AS non_null_count, max(length("address")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'city' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("city") AS non_null_count, max(length("city")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'state' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("state") AS non_null_count, max(length("state")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'zip' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("zip") AS non_null_count, max(length("zip")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'lat' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("lat") AS non_null_count, max(length("lat")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'lon' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("lon") AS non_null_count, max(length("lon")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'phone' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("phone") AS non_null_count, max(length("phone")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'revenue' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("revenue") AS non_null_count, max(length("revenue")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'utilization' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("utilization") AS non_null_count, max(length("utilization")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'location' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("location") AS non_null_count, max(length("location")) AS max_length FROM stg_organizations
    UNION ALL SELECT 'stg_providers' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'organization' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("organization") AS non_null_count, max(length("organization")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'name' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("name") AS non_null_count, max(length("name")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'gender' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("gender") AS non_null_count, max(length("gender")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'specialty' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("specialty") AS non_null_count, max(length("specialty")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'address' AS column_name, 6 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("address") AS non_null_count, max(length("address")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'city' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("city") AS non_null_count, max(length("city")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'state' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("state") AS non_null_count, max(length("state")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'zip' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("zip") AS non_null_count, max(length("zip")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'lat' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("lat") AS non_null_count, max(length("lat")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'lon' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("lon") AS non_null_count, max(length("lon")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'utilization' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("utilization") AS non_null_count, max(length("utilization")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'location' AS column_name, 13 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("location") AS non_null_count, max(length("location")) AS max_length FROM stg_providers
    UNION ALL SELECT 'stg_payers' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'name' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("name") AS non_null_count, max(length("name")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'ownership' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("ownership") AS non_null_count, max(length("ownership")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'address' AS column_name, 4 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("address") AS non_null_count, max(length("address")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'city' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 255 AS declared_length, 'YES' AS is_nullable, count("city") AS non_null_count, max(length("city")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'state_headquarters' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("state_headquarters") AS non_null_count, max(length("state_headquarters")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'zip' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("zip") AS non_null_count, max(length("zip")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'phone' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("phone") AS non_null_count, max(length("phone")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'amount_contracted' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("amount_contracted") AS non_null_count, max(length("amount_contracted")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'amount_unreimbursed' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("amount_unreimbursed") AS non_null_count, max(length("amount_unreimbursed")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'revenue' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("revenue") AS non_null_count, max(length("revenue")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_encounters' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("covered_encounters") AS non_null_count, max(length("covered_encounters")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_encounters' AS column_name, 13 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("uncovered_encounters") AS non_null_count, max(length("uncovered_encounters")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_medications' AS column_name, 14 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("covered_medications") AS non_null_count, max(length("covered_medications")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_medications' AS column_name, 15 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("uncovered_medications") AS non_null_count, max(length("uncovered_medications")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_procedures' AS column_name, 16 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("covered_procedures") AS non_null_count, max(length("covered_procedures")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_procedures' AS column_name, 17 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("uncovered_procedures") AS non_null_count, max(length("uncovered_procedures")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_immunizations' AS column_name, 18 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("covered_immunizations") AS non_null_count, max(length("covered_immunizations")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_immunizations' AS column_name, 19 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("uncovered_immunizations") AS non_null_count, max(length("uncovered_immunizations")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'unique_customers' AS column_name, 20 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("unique_customers") AS non_null_count, max(length("unique_customers")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'qols_avg' AS column_name, 21 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("qols_avg") AS non_null_count, max(length("qols_avg")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'member_months' AS column_name, 22 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("member_months") AS non_null_count, max(length("member_months")) AS max_length FROM stg_payers
    UNION ALL SELECT 'stg_encounters' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'start' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("start") AS non_null_count, max(length("start")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'stop' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("stop") AS non_null_count, max(length("stop")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'patient' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patient") AS non_null_count, max(length("patient")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'organization' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("organization") AS non_null_count, max(length("organization")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'provider' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("provider") AS non_null_count, max(length("provider")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'payer' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("payer") AS non_null_count, max(length("payer")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'encounterclass' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("encounterclass") AS non_null_count, max(length("encounterclass")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'code' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("code") AS non_null_count, max(length("code")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'description' AS column_name, 10 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("description") AS non_null_count, max(length("description")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'base_encounter_cost' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("base_encounter_cost") AS non_null_count, max(length("base_encounter_cost")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'total_claim_cost' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("total_claim_cost") AS non_null_count, max(length("total_claim_cost")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'payer_coverage' AS column_name, 13 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("payer_coverage") AS non_null_count, max(length("payer_coverage")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'reasoncode' AS column_name, 14 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("reasoncode") AS non_null_count, max(length("reasoncode")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'reasondescription' AS column_name, 15 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("reasondescription") AS non_null_count, max(length("reasondescription")) AS max_length FROM stg_encounters
    UNION ALL SELECT 'stg_conditions' AS table_name, 'start' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("start") AS non_null_count, max(length("start")) AS max_length FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'stop' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("stop") AS non_null_count, max(length("stop")) AS max_length FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'patient' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patient") AS non_null_count, max(length("patient")) AS max_length FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'encounter' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("encounter") AS non_null_count, max(length("encounter")) AS max_length FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'code' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("code") AS non_null_count, max(length("code")) AS max_length FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'description' AS column_name, 6 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("description") AS non_null_count, max(length("description")) AS max_length FROM stg_conditions
    UNION ALL SELECT 'stg_procedures' AS table_name, 'start' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("start") AS non_null_count, max(length("start")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'stop' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("stop") AS non_null_count, max(length("stop")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'patient' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patient") AS non_null_count, max(length("patient")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'encounter' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("encounter") AS non_null_count, max(length("encounter")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'code' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("code") AS non_null_count, max(length("code")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'description' AS column_name, 6 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("description") AS non_null_count, max(length("description")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'base_cost' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("base_cost") AS non_null_count, max(length("base_cost")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'reasoncode' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("reasoncode") AS non_null_count, max(length("reasoncode")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'reasondescription' AS column_name, 9 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("reasondescription") AS non_null_count, max(length("reasondescription")) AS max_length FROM stg_procedures
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'date' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("date") AS non_null_count, max(length("date")) AS max_length FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'patient' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patient") AS non_null_count, max(length("patient")) AS max_length FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'encounter' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("encounter") AS non_null_count, max(length("encounter")) AS max_length FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'code' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("code") AS non_null_count, max(length("code")) AS max_length FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'description' AS column_name, 5 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("description") AS non_null_count, max(length("description")) AS max_length FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'base_cost' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("base_cost") AS non_null_count, max(length("base_cost")) AS max_length FROM stg_immunizations
    UNION ALL SELECT 'stg_medications' AS table_name, 'start' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("start") AS non_null_count, max(length("start")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'stop' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("stop") AS non_null_count, max(length("stop")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'patient' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patient") AS non_null_count, max(length("patient")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'payer' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("payer") AS non_null_count, max(length("payer")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'encounter' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("encounter") AS non_null_count, max(length("encounter")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'code' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("code") AS non_null_count, max(length("code")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'description' AS column_name, 7 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("description") AS non_null_count, max(length("description")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'base_cost' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("base_cost") AS non_null_count, max(length("base_cost")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'payer_coverage' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("payer_coverage") AS non_null_count, max(length("payer_coverage")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'dispenses' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("dispenses") AS non_null_count, max(length("dispenses")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'totalcost' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("totalcost") AS non_null_count, max(length("totalcost")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'reasoncode' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("reasoncode") AS non_null_count, max(length("reasoncode")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'reasondescription' AS column_name, 13 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("reasondescription") AS non_null_count, max(length("reasondescription")) AS max_length FROM stg_medications
    UNION ALL SELECT 'stg_observations' AS table_name, 'date' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("date") AS non_null_count, max(length("date")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'patient' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patient") AS non_null_count, max(length("patient")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'encounter' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("encounter") AS non_null_count, max(length("encounter")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'category' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("category") AS non_null_count, max(length("category")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'code' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("code") AS non_null_count, max(length("code")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'description' AS column_name, 6 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("description") AS non_null_count, max(length("description")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'value' AS column_name, 7 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("value") AS non_null_count, max(length("value")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'units' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("units") AS non_null_count, max(length("units")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'type' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("type") AS non_null_count, max(length("type")) AS max_length FROM stg_observations
    UNION ALL SELECT 'stg_claims' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'patientid' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patientid") AS non_null_count, max(length("patientid")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'providerid' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("providerid") AS non_null_count, max(length("providerid")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'primarypayer' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("primarypayer") AS non_null_count, max(length("primarypayer")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'secondarypayer' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("secondarypayer") AS non_null_count, max(length("secondarypayer")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'departmentid' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("departmentid") AS non_null_count, max(length("departmentid")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'patientdepartmentid' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patientdepartmentid") AS non_null_count, max(length("patientdepartmentid")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis1' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis1") AS non_null_count, max(length("diagnosis1")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis2' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis2") AS non_null_count, max(length("diagnosis2")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis3' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis3") AS non_null_count, max(length("diagnosis3")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis4' AS column_name, 11 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis4") AS non_null_count, max(length("diagnosis4")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis5' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis5") AS non_null_count, max(length("diagnosis5")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis6' AS column_name, 13 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis6") AS non_null_count, max(length("diagnosis6")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis7' AS column_name, 14 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis7") AS non_null_count, max(length("diagnosis7")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis8' AS column_name, 15 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosis8") AS non_null_count, max(length("diagnosis8")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'referringprovider' AS column_name, 16 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("referringprovider") AS non_null_count, max(length("referringprovider")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'appointmentid' AS column_name, 17 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("appointmentid") AS non_null_count, max(length("appointmentid")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'currentstatus' AS column_name, 18 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("currentstatus") AS non_null_count, max(length("currentstatus")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'servicedate' AS column_name, 19 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("servicedate") AS non_null_count, max(length("servicedate")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'supervisingprovider' AS column_name, 20 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("supervisingprovider") AS non_null_count, max(length("supervisingprovider")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'status1' AS column_name, 21 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("status1") AS non_null_count, max(length("status1")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'status2' AS column_name, 22 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("status2") AS non_null_count, max(length("status2")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'statusp' AS column_name, 23 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("statusp") AS non_null_count, max(length("statusp")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'outstanding1' AS column_name, 24 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("outstanding1") AS non_null_count, max(length("outstanding1")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'outstanding2' AS column_name, 25 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("outstanding2") AS non_null_count, max(length("outstanding2")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'outstandingp' AS column_name, 26 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("outstandingp") AS non_null_count, max(length("outstandingp")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'lastbilleddate1' AS column_name, 27 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("lastbilleddate1") AS non_null_count, max(length("lastbilleddate1")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'lastbilleddate2' AS column_name, 28 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("lastbilleddate2") AS non_null_count, max(length("lastbilleddate2")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'lastbilleddatep' AS column_name, 29 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("lastbilleddatep") AS non_null_count, max(length("lastbilleddatep")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'healthcareclaimtypeid1' AS column_name, 30 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("healthcareclaimtypeid1") AS non_null_count, max(length("healthcareclaimtypeid1")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'claimtypeid2' AS column_name, 31 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("claimtypeid2") AS non_null_count, max(length("claimtypeid2")) AS max_length FROM stg_claims
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'id' AS column_name, 1 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("id") AS non_null_count, max(length("id")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'claimid' AS column_name, 2 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("claimid") AS non_null_count, max(length("claimid")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'chargeid' AS column_name, 3 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("chargeid") AS non_null_count, max(length("chargeid")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'patientid' AS column_name, 4 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patientid") AS non_null_count, max(length("patientid")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'type' AS column_name, 5 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("type") AS non_null_count, max(length("type")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'amount' AS column_name, 6 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("amount") AS non_null_count, max(length("amount")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'method' AS column_name, 7 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("method") AS non_null_count, max(length("method")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'fromdate' AS column_name, 8 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("fromdate") AS non_null_count, max(length("fromdate")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'todate' AS column_name, 9 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("todate") AS non_null_count, max(length("todate")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'placeofservice' AS column_name, 10 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("placeofservice") AS non_null_count, max(length("placeofservice")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'procedure' AS column_name, 11 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("procedure") AS non_null_count, max(length("procedure")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'modifier1' AS column_name, 12 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("modifier1") AS non_null_count, max(length("modifier1")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'modifier2' AS column_name, 13 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("modifier2") AS non_null_count, max(length("modifier2")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr1' AS column_name, 14 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosisr1") AS non_null_count, max(length("diagnosisr1")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr2' AS column_name, 15 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosisr2") AS non_null_count, max(length("diagnosisr2")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr3' AS column_name, 16 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosisr3") AS non_null_count, max(length("diagnosisr3")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr4' AS column_name, 17 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("diagnosisr4") AS non_null_count, max(length("diagnosisr4")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'units' AS column_name, 18 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("units") AS non_null_count, max(length("units")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'department' AS column_name, 19 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("department") AS non_null_count, max(length("department")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'notes' AS column_name, 20 AS ordinal, 'varchar' AS data_type, -1 AS declared_length, 'YES' AS is_nullable, count("notes") AS non_null_count, max(length("notes")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'unitamount' AS column_name, 21 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("unitamount") AS non_null_count, max(length("unitamount")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'transferout' AS column_name, 22 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("transferout") AS non_null_count, max(length("transferout")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'transferin' AS column_name, 23 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("transferin") AS non_null_count, max(length("transferin")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'paymentin' AS column_name, 24 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("paymentin") AS non_null_count, max(length("paymentin")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'adjustment' AS column_name, 25 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("adjustment") AS non_null_count, max(length("adjustment")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'transferout2' AS column_name, 26 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("transferout2") AS non_null_count, max(length("transferout2")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'outstanding' AS column_name, 27 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("outstanding") AS non_null_count, max(length("outstanding")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'appointmentid' AS column_name, 28 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("appointmentid") AS non_null_count, max(length("appointmentid")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'linenumber' AS column_name, 29 AS ordinal, 'varchar' AS data_type, 50 AS declared_length, 'YES' AS is_nullable, count("linenumber") AS non_null_count, max(length("linenumber")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'patientinsuranceid' AS column_name, 30 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("patientinsuranceid") AS non_null_count, max(length("patientinsuranceid")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'feeschedule' AS column_name, 31 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("feeschedule") AS non_null_count, max(length("feeschedule")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'providerid' AS column_name, 32 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("providerid") AS non_null_count, max(length("providerid")) AS max_length FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'supervisingproviderid' AS column_name, 33 AS ordinal, 'varchar' AS data_type, 100 AS declared_length, 'YES' AS is_nullable, count("supervisingproviderid") AS non_null_count, max(length("supervisingproviderid")) AS max_length FROM stg_claims_transactions
)
