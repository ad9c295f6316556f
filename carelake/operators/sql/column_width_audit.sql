-- Bounded staging columns: declared width, longest value in UTF-8 bytes and overflowing rows.
SELECT table_name, column_name, CAST(declared_width AS INTEGER) AS declared_width,
       CAST(max_bytes AS INTEGER) AS max_bytes, CAST(overflow_rows AS BIGINT) AS overflow_rows
FROM (
    SELECT 'stg_patients' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'birthdate' AS column_name, 50 AS declared_width, max(strlen("birthdate")) AS max_bytes, count(*) FILTER (WHERE strlen("birthdate") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'deathdate' AS column_name, 50 AS declared_width, max(strlen("deathdate")) AS max_bytes, count(*) FILTER (WHERE strlen("deathdate") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'ssn' AS column_name, 50 AS declared_width, max(strlen("ssn")) AS max_bytes, count(*) FILTER (WHERE strlen("ssn") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'drivers' AS column_name, 100 AS declared_width, max(strlen("drivers")) AS max_bytes, count(*) FILTER (WHERE strlen("drivers") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'passport' AS column_name, 100 AS declared_width, max(strlen("passport")) AS max_bytes, count(*) FILTER (WHERE strlen("passport") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'prefix' AS column_name, 50 AS declared_width, max(strlen("prefix")) AS max_bytes, count(*) FILTER (WHERE strlen("prefix") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'first' AS column_name, 255 AS declared_width, max(strlen("first")) AS max_bytes, count(*) FILTER (WHERE strlen("first") > 255) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'last' AS column_name, 255 AS declared_width, max(strlen("last")) AS max_bytes, count(*) FILTER (WHERE strlen("last") > 255) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'suffix' AS column_name, 50 AS declared_width, max(strlen("suffix")) AS max_bytes, count(*) FILTER (WHERE strlen("suffix") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'maiden' AS column_name, 255 AS declared_width, max(strlen("maiden")) AS max_bytes, count(*) FILTER (WHERE strlen("maiden") > 255) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'marital' AS column_name, 50 AS declared_width, max(strlen("marital")) AS max_bytes, count(*) FILTER (WHERE strlen("marital") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'race' AS column_name, 100 AS declared_width, max(strlen("race")) AS max_bytes, count(*) FILTER (WHERE strlen("race") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'ethnicity' AS column_name, 100 AS declared_width, max(strlen("ethnicity")) AS max_bytes, count(*) FILTER (WHERE strlen("ethnicity") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'gender' AS column_name, 50 AS declared_width, max(strlen("gender")) AS max_bytes, count(*) FILTER (WHERE strlen("gender") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'city' AS column_name, 255 AS declared_width, max(strlen("city")) AS max_bytes, count(*) FILTER (WHERE strlen("city") > 255) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'state' AS column_name, 100 AS declared_width, max(strlen("state")) AS max_bytes, count(*) FILTER (WHERE strlen("state") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'county' AS column_name, 255 AS declared_width, max(strlen("county")) AS max_bytes, count(*) FILTER (WHERE strlen("county") > 255) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'fips' AS column_name, 50 AS declared_width, max(strlen("fips")) AS max_bytes, count(*) FILTER (WHERE strlen("fips") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'zip' AS column_name, 50 AS declared_width, max(strlen("zip")) AS max_bytes, count(*) FILTER (WHERE strlen("zip") > 50) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'lat' AS column_name, 100 AS declared_width, max(strlen("lat")) AS max_bytes, count(*) FILTER (WHERE strlen("lat") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'lon' AS column_name, 100 AS declared_width, max(strlen("lon")) AS max_bytes, count(*) FILTER (WHERE strlen("lon") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'healthcare' AS column_name, 100 AS declared_width, max(strlen("healthcare")) AS max_bytes, count(*) FILTER (WHERE strlen("healthcare") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'healthcare_coverage' AS column_name, 100 AS declared_width, max(strlen("healthcare_coverage")) AS max_bytes, count(*) FILTER (WHERE strlen("healthcare_coverage") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'income' AS column_name, 100 AS declared_width, max(strlen("income")) AS max_bytes, count(*) FILTER (WHERE strlen("income") > 100) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_patients' AS table_name, 'location' AS column_name, 255 AS declared_width, max(strlen("location")) AS max_bytes, count(*) FILTER (WHERE strlen("location") > 255) AS overflow_rows FROM stg_patients
    UNION ALL SELECT 'stg_organizations' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'name' AS column_name, 255 AS declared_width, max(strlen("name")) AS max_bytes, count(*) FILTER (WHERE strlen("name") > 255) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'city' AS column_name, 255 AS declared_width, max(strlen("city")) AS max_bytes, count(*) FILTER (WHERE strlen("city") > 255) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'state' AS column_name, 100 AS declared_width, max(strlen("state")) AS max_bytes, count(*) FILTER (WHERE strlen("state") > 100) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'zip' AS column_name, 50 AS declared_width, max(strlen("zip")) AS max_bytes, count(*) FILTER (WHERE strlen("zip") > 50) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'lat' AS column_name, 100 AS declared_width, max(strlen("lat")) AS max_bytes, count(*) FILTER (WHERE strlen("lat") > 100) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'lon' AS column_name, 100 AS declared_width, max(strlen("lon")) AS max_bytes, count(*) FILTER (WHERE strlen("lon") > 100) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'phone' AS column_name, 50 AS declared_width, max(strlen("phone")) AS max_bytes, count(*) FILTER (WHERE strlen("phone") > 50) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'revenue' AS column_name, 100 AS declared_width, max(strlen("revenue")) AS max_bytes, count(*) FILTER (WHERE strlen("revenue") > 100) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'utilization' AS column_name, 100 AS declared_width, max(strlen("utilization")) AS max_bytes, count(*) FILTER (WHERE strlen("utilization") > 100) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_organizations' AS table_name, 'location' AS column_name, 255 AS declared_width, max(strlen("location")) AS max_bytes, count(*) FILTER (WHERE strlen("location") > 255) AS overflow_rows FROM stg_organizations
    UNION ALL SELECT 'stg_providers' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'organization' AS column_name, 100 AS declared_width, max(strlen("organization")) AS max_bytes, count(*) FILTER (WHERE strlen("organization") > 100) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'name' AS column_name, 255 AS declared_width, max(strlen("name")) AS max_bytes, count(*) FILTER (WHERE strlen("name") > 255) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'gender' AS column_name, 50 AS declared_width, max(strlen("gender")) AS max_bytes, count(*) FILTER (WHERE strlen("gender") > 50) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'specialty' AS column_name, 255 AS declared_width, max(strlen("specialty")) AS max_bytes, count(*) FILTER (WHERE strlen("specialty") > 255) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'city' AS column_name, 255 AS declared_width, max(strlen("city")) AS max_bytes, count(*) FILTER (WHERE strlen("city") > 255) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'state' AS column_name, 100 AS declared_width, max(strlen("state")) AS max_bytes, count(*) FILTER (WHERE strlen("state") > 100) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'zip' AS column_name, 50 AS declared_width, max(strlen("zip")) AS max_bytes, count(*) FILTER (WHERE strlen("zip") > 50) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'lat' AS column_name, 100 AS declared_width, max(strlen("lat")) AS max_bytes, count(*) FILTER (WHERE strlen("lat") > 100) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'lon' AS column_name, 100 AS declared_width, max(strlen("lon")) AS max_bytes, count(*) FILTER (WHERE strlen("lon") > 100) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'utilization' AS column_name, 100 AS declared_width, max(strlen("utilization")) AS max_bytes, count(*) FILTER (WHERE strlen("utilization") > 100) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_providers' AS table_name, 'location' AS column_name, 255 AS declared_width, max(strlen("location")) AS max_bytes, count(*) FILTER (WHERE strlen("location") > 255) AS overflow_rows FROM stg_providers
    UNION ALL SELECT 'stg_payers' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'name' AS column_name, 255 AS declared_width, max(strlen("name")) AS max_bytes, count(*) FILTER (WHERE strlen("name") > 255) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'ownership' AS column_name, 100 AS declared_width, max(strlen("ownership")) AS max_bytes, count(*) FILTER (WHERE strlen("ownership") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'city' AS column_name, 255 AS declared_width, max(strlen("city")) AS max_bytes, count(*) FILTER (WHERE strlen("city") > 255) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'state_headquarters' AS column_name, 100 AS declared_width, max(strlen("state_headquarters")) AS max_bytes, count(*) FILTER (WHERE strlen("state_headquarters") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'zip' AS column_name, 50 AS declared_width, max(strlen("zip")) AS max_bytes, count(*) FILTER (WHERE strlen("zip") > 50) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'phone' AS column_name, 50 AS declared_width, max(strlen("phone")) AS max_bytes, count(*) FILTER (WHERE strlen("phone") > 50) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'amount_contracted' AS column_name, 100 AS declared_width, max(strlen("amount_contracted")) AS max_bytes, count(*) FILTER (WHERE strlen("amount_contracted") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'amount_unreimbursed' AS column_name, 100 AS declared_width, max(strlen("amount_unreimbursed")) AS max_bytes, count(*) FILTER (WHERE strlen("amount_unreimbursed") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'revenue' AS column_name, 100 AS declared_width, max(strlen("revenue")) AS max_bytes, count(*) FILTER (WHERE strlen("revenue") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_encounters' AS column_name, 100 AS declared_width, max(strlen("covered_encounters")) AS max_bytes, count(*) FILTER (WHERE strlen("covered_encounters") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_encounters' AS column_name, 100 AS declared_width, max(strlen("uncovered_encounters")) AS max_bytes, count(*) FILTER (WHERE strlen("uncovered_encounters") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_medications' AS column_name, 100 AS declared_width, max(strlen("covered_medications")) AS max_bytes, count(*) FILTER (WHERE strlen("covered_medications") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_medications' AS column_name, 100 AS declared_width, max(strlen("uncovered_medications")) AS max_bytes, count(*) FILTER (WHERE strlen("uncovered_medications") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_procedures' AS column_name, 100 AS declared_width, max(strlen("covered_procedures")) AS max_bytes, count(*) FILTER (WHERE strlen("covered_procedures") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_procedures' AS column_name, 100 AS declared_width, max(strlen("uncovered_procedures")) AS max_bytes, count(*) FILTER (WHERE strlen("uncovered_procedures") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'covered_immunizations' AS column_name, 100 AS declared_width, max(strlen("covered_immunizations")) AS max_bytes, count(*) FILTER (WHERE strlen("covered_immunizations") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'uncovered_immunizations' AS column_name, 100 AS declared_width, max(strlen("uncovered_immunizations")) AS max_bytes, count(*) FILTER (WHERE strlen("uncovered_immunizations") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'unique_customers' AS column_name, 100 AS declared_width, max(strlen("unique_customers")) AS max_bytes, count(*) FILTER (WHERE strlen("unique_customers") > 100) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'qols_avg' AS column_name, 50 AS declared_width, max(strlen("qols_avg")) AS max_bytes, count(*) FILTER (WHERE strlen("qols_avg") > 50) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_payers' AS table_name, 'member_months' AS column_name, 50 AS declared_width, max(strlen("member_months")) AS max_bytes, count(*) FILTER (WHERE strlen("member_months") > 50) AS overflow_rows FROM stg_payers
    UNION ALL SELECT 'stg_encounters' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'start' AS column_name, 50 AS declared_width, max(strlen("start")) AS max_bytes, count(*) FILTER (WHERE strlen("start") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'stop' AS column_name, 50 AS declared_width, max(strlen("stop")) AS max_bytes, count(*) FILTER (WHERE strlen("stop") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'patient' AS column_name, 100 AS declared_width, max(strlen("patient")) AS max_bytes, count(*) FILTER (WHERE strlen("patient") > 100) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'organization' AS column_name, 100 AS declared_width, max(strlen("organization")) AS max_bytes, count(*) FILTER (WHERE strlen("organization") > 100) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'provider' AS column_name, 100 AS declared_width, max(strlen("provider")) AS max_bytes, count(*) FILTER (WHERE strlen("provider") > 100) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'payer' AS column_name, 100 AS declared_width, max(strlen("payer")) AS max_bytes, count(*) FILTER (WHERE strlen("payer") > 100) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'encounterclass' AS column_name, 50 AS declared_width, max(strlen("encounterclass")) AS max_bytes, count(*) FILTER (WHERE strlen("encounterclass") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'code' AS column_name, 50 AS declared_width, max(strlen("code")) AS max_bytes, count(*) FILTER (WHERE strlen("code") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'base_encounter_cost' AS column_name, 50 AS declared_width, max(strlen("base_encounter_cost")) AS max_bytes, count(*) FILTER (WHERE strlen("base_encounter_cost") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'total_claim_cost' AS column_name, 50 AS declared_width, max(strlen("total_claim_cost")) AS max_bytes, count(*) FILTER (WHERE strlen("total_claim_cost") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'payer_coverage' AS column_name, 50 AS declared_width, max(strlen("payer_coverage")) AS max_bytes, count(*) FILTER (WHERE strlen("payer_coverage") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_encounters' AS table_name, 'reasoncode' AS column_name, 50 AS declared_width, max(strlen("reasoncode")) AS max_bytes, count(*) FILTER (WHERE strlen("reasoncode") > 50) AS overflow_rows FROM stg_encounters
    UNION ALL SELECT 'stg_conditions' AS table_name, 'start' AS column_name, 50 AS declared_width, max(strlen("start")) AS max_bytes, count(*) FILTER (WHERE strlen("start") > 50) AS overflow_rows FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'stop' AS column_name, 50 AS declared_width, max(strlen("stop")) AS max_bytes, count(*) FILTER (WHERE strlen("stop") > 50) AS overflow_rows FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'patient' AS column_name, 100 AS declared_width, max(strlen("patient")) AS max_bytes, count(*) FILTER (WHERE strlen("patient") > 100) AS overflow_rows FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'encounter' AS column_name, 100 AS declared_width, max(strlen("encounter")) AS max_bytes, count(*) FILTER (WHERE strlen("encounter") > 100) AS overflow_rows FROM stg_conditions
    UNION ALL SELECT 'stg_conditions' AS table_name, 'code' AS column_name, 50 AS declared_width, max(strlen("code")) AS max_bytes, count(*) FILTER (WHERE strlen("code") > 50) AS overflow_rows FROM stg_conditions
    UNION ALL SELECT 'stg_procedures' AS table_name, 'start' AS column_name, 50 AS declared_width, max(strlen("start")) AS max_bytes, count(*) FILTER (WHERE strlen("start") > 50) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'stop' AS column_name, 50 AS declared_width, max(strlen("stop")) AS max_bytes, count(*) FILTER (WHERE strlen("stop") > 50) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'patient' AS column_name, 100 AS declared_width, max(strlen("patient")) AS max_bytes, count(*) FILTER (WHERE strlen("patient") > 100) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'encounter' AS column_name, 100 AS declared_width, max(strlen("encounter")) AS max_bytes, count(*) FILTER (WHERE strlen("encounter") > 100) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'code' AS column_name, 50 AS declared_width, max(strlen("code")) AS max_bytes, count(*) FILTER (WHERE strlen("code") > 50) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'base_cost' AS column_name, 50 AS declared_width, max(strlen("base_cost")) AS max_bytes, count(*) FILTER (WHERE strlen("base_cost") > 50) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_procedures' AS table_name, 'reasoncode' AS column_name, 50 AS declared_width, max(strlen("reasoncode")) AS max_bytes, count(*) FILTER (WHERE strlen("reasoncode") > 50) AS overflow_rows FROM stg_procedures
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'date' AS column_name, 50 AS declared_width, max(strlen("date")) AS max_bytes, count(*) FILTER (WHERE strlen("date") > 50) AS overflow_rows FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'patient' AS column_name, 100 AS declared_width, max(strlen("patient")) AS max_bytes, count(*) FILTER (WHERE strlen("patient") > 100) AS overflow_rows FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'encounter' AS column_name, 100 AS declared_width, max(strlen("encounter")) AS max_bytes, count(*) FILTER (WHERE strlen("encounter") > 100) AS overflow_rows FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'code' AS column_name, 50 AS declared_width, max(strlen("code")) AS max_bytes, count(*) FILTER (WHERE strlen("code") > 50) AS overflow_rows FROM stg_immunizations
    UNION ALL SELECT 'stg_immunizations' AS table_name, 'base_cost' AS column_name, 50 AS declared_width, max(strlen("base_cost")) AS max_bytes, count(*) FILTER (WHERE strlen("base_cost") > 50) AS overflow_rows FROM stg_immunizations
    UNION ALL SELECT 'stg_medications' AS table_name, 'start' AS column_name, 50 AS declared_width, max(strlen("start")) AS max_bytes, count(*) FILTER (WHERE strlen("start") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'stop' AS column_name, 50 AS declared_width, max(strlen("stop")) AS max_bytes, count(*) FILTER (WHERE strlen("stop") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'patient' AS column_name, 100 AS declared_width, max(strlen("patient")) AS max_bytes, count(*) FILTER (WHERE strlen("patient") > 100) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'payer' AS column_name, 100 AS declared_width, max(strlen("payer")) AS max_bytes, count(*) FILTER (WHERE strlen("payer") > 100) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'encounter' AS column_name, 100 AS declared_width, max(strlen("encounter")) AS max_bytes, count(*) FILTER (WHERE strlen("encounter") > 100) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'code' AS column_name, 50 AS declared_width, max(strlen("code")) AS max_bytes, count(*) FILTER (WHERE strlen("code") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'base_cost' AS column_name, 50 AS declared_width, max(strlen("base_cost")) AS max_bytes, count(*) FILTER (WHERE strlen("base_cost") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'payer_coverage' AS column_name, 50 AS declared_width, max(strlen("payer_coverage")) AS max_bytes, count(*) FILTER (WHERE strlen("payer_coverage") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'dispenses' AS column_name, 50 AS declared_width, max(strlen("dispenses")) AS max_bytes, count(*) FILTER (WHERE strlen("dispenses") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'totalcost' AS column_name, 50 AS declared_width, max(strlen("totalcost")) AS max_bytes, count(*) FILTER (WHERE strlen("totalcost") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_medications' AS table_name, 'reasoncode' AS column_name, 50 AS declared_width, max(strlen("reasoncode")) AS max_bytes, count(*) FILTER (WHERE strlen("reasoncode") > 50) AS overflow_rows FROM stg_medications
    UNION ALL SELECT 'stg_observations' AS table_name, 'date' AS column_name, 50 AS declared_width, max(strlen("date")) AS max_bytes, count(*) FILTER (WHERE strlen("date") > 50) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'patient' AS column_name, 100 AS declared_width, max(strlen("patient")) AS max_bytes, count(*) FILTER (WHERE strlen("patient") > 100) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'encounter' AS column_name, 100 AS declared_width, max(strlen("encounter")) AS max_bytes, count(*) FILTER (WHERE strlen("encounter") > 100) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'category' AS column_name, 50 AS declared_width, max(strlen("category")) AS max_bytes, count(*) FILTER (WHERE strlen("category") > 50) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'code' AS column_name, 50 AS declared_width, max(strlen("code")) AS max_bytes, count(*) FILTER (WHERE strlen("code") > 50) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'units' AS column_name, 50 AS declared_width, max(strlen("units")) AS max_bytes, count(*) FILTER (WHERE strlen("units") > 50) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_observations' AS table_name, 'type' AS column_name, 50 AS declared_width, max(strlen("type")) AS max_bytes, count(*) FILTER (WHERE strlen("type") > 50) AS overflow_rows FROM stg_observations
    UNION ALL SELECT 'stg_claims' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'patientid' AS column_name, 100 AS declared_width, max(strlen("patientid")) AS max_bytes, count(*) FILTER (WHERE strlen("patientid") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'providerid' AS column_name, 100 AS declared_width, max(strlen("providerid")) AS max_bytes, count(*) FILTER (WHERE strlen("providerid") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'primarypayer' AS column_name, 100 AS declared_width, max(strlen("primarypayer")) AS max_bytes, count(*) FILTER (WHERE strlen("primarypayer") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'secondarypayer' AS column_name, 100 AS declared_width, max(strlen("secondarypayer")) AS max_bytes, count(*) FILTER (WHERE strlen("secondarypayer") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'departmentid' AS column_name, 100 AS declared_width, max(strlen("departmentid")) AS max_bytes, count(*) FILTER (WHERE strlen("departmentid") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'patientdepartmentid' AS column_name, 100 AS declared_width, max(strlen("patientdepartmentid")) AS max_bytes, count(*) FILTER (WHERE strlen("patientdepartmentid") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis1' AS column_name, 50 AS declared_width, max(strlen("diagnosis1")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis1") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis2' AS column_name, 50 AS declared_width, max(strlen("diagnosis2")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis2") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis3' AS column_name, 50 AS declared_width, max(strlen("diagnosis3")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis3") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis4' AS column_name, 50 AS declared_width, max(strlen("diagnosis4")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis4") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis5' AS column_name, 50 AS declared_width, max(strlen("diagnosis5")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis5") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis6' AS column_name, 50 AS declared_width, max(strlen("diagnosis6")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis6") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis7' AS column_name, 50 AS declared_width, max(strlen("diagnosis7")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis7") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'diagnosis8' AS column_name, 50 AS declared_width, max(strlen("diagnosis8")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosis8") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'referringprovider' AS column_name, 100 AS declared_width, max(strlen("referringprovider")) AS max_bytes, count(*) FILTER (WHERE strlen("referringprovider") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'appointmentid' AS column_name, 100 AS declared_width, max(strlen("appointmentid")) AS max_bytes, count(*) FILTER (WHERE strlen("appointmentid") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'currentstatus' AS column_name, 50 AS declared_width, max(strlen("currentstatus")) AS max_bytes, count(*) FILTER (WHERE strlen("currentstatus") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'servicedate' AS column_name, 50 AS declared_width, max(strlen("servicedate")) AS max_bytes, count(*) FILTER (WHERE strlen("servicedate") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'supervisingprovider' AS column_name, 100 AS declared_width, max(strlen("supervisingprovider")) AS max_bytes, count(*) FILTER (WHERE strlen("supervisingprovider") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'status1' AS column_name, 50 AS declared_width, max(strlen("status1")) AS max_bytes, count(*) FILTER (WHERE strlen("status1") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'status2' AS column_name, 50 AS declared_width, max(strlen("status2")) AS max_bytes, count(*) FILTER (WHERE strlen("status2") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'statusp' AS column_name, 50 AS declared_width, max(strlen("statusp")) AS max_bytes, count(*) FILTER (WHERE strlen("statusp") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'outstanding1' AS column_name, 100 AS declared_width, max(strlen("outstanding1")) AS max_bytes, count(*) FILTER (WHERE strlen("outstanding1") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'outstanding2' AS column_name, 100 AS declared_width, max(strlen("outstanding2")) AS max_bytes, count(*) FILTER (WHERE strlen("outstanding2") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'outstandingp' AS column_name, 100 AS declared_width, max(strlen("outstandingp")) AS max_bytes, count(*) FILTER (WHERE strlen("outstandingp") > 100) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'lastbilleddate1' AS column_name, 50 AS declared_width, max(strlen("lastbilleddate1")) AS max_bytes, count(*) FILTER (WHERE strlen("lastbilleddate1") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'lastbilleddate2' AS column_name, 50 AS declared_width, max(strlen("lastbilleddate2")) AS max_bytes, count(*) FILTER (WHERE strlen("lastbilleddate2") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'lastbilleddatep' AS column_name, 50 AS declared_width, max(strlen("lastbilleddatep")) AS max_bytes, count(*) FILTER (WHERE strlen("lastbilleddatep") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'healthcareclaimtypeid1' AS column_name, 50 AS declared_width, max(strlen("healthcareclaimtypeid1")) AS max_bytes, count(*) FILTER (WHERE strlen("healthcareclaimtypeid1") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims' AS table_name, 'claimtypeid2' AS column_name, 50 AS declared_width, max(strlen("claimtypeid2")) AS max_bytes, count(*) FILTER (WHERE strlen("claimtypeid2") > 50) AS overflow_rows FROM stg_claims
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'id' AS column_name, 100 AS declared_width, max(strlen("id")) AS max_bytes, count(*) FILTER (WHERE strlen("id") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'claimid' AS column_name, 100 AS declared_width, max(strlen("claimid")) AS max_bytes, count(*) FILTER (WHERE strlen("claimid") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'chargeid' AS column_name, 100 AS declared_width, max(strlen("chargeid")) AS max_bytes, count(*) FILTER (WHERE strlen("chargeid") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'patientid' AS column_name, 100 AS declared_width, max(strlen("patientid")) AS max_bytes, count(*) FILTER (WHERE strlen("patientid") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'type' AS column_name, 50 AS declared_width, max(strlen("type")) AS max_bytes, count(*) FILTER (WHERE strlen("type") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'amount' AS column_name, 100 AS declared_width, max(strlen("amount")) AS max_bytes, count(*) FILTER (WHERE strlen("amount") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'method' AS column_name, 50 AS declared_width, max(strlen("method")) AS max_bytes, count(*) FILTER (WHERE strlen("method") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'fromdate' AS column_name, 50 AS declared_width, max(strlen("fromdate")) AS max_bytes, count(*) FILTER (WHERE strlen("fromdate") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'todate' AS column_name, 50 AS declared_width, max(strlen("todate")) AS max_bytes, count(*) FILTER (WHERE strlen("todate") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'placeofservice' AS column_name, 100 AS declared_width, max(strlen("placeofservice")) AS max_bytes, count(*) FILTER (WHERE strlen("placeofservice") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'modifier1' AS column_name, 50 AS declared_width, max(strlen("modifier1")) AS max_bytes, count(*) FILTER (WHERE strlen("modifier1") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'modifier2' AS column_name, 50 AS declared_width, max(strlen("modifier2")) AS max_bytes, count(*) FILTER (WHERE strlen("modifier2") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr1' AS column_name, 50 AS declared_width, max(strlen("diagnosisr1")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosisr1") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr2' AS column_name, 50 AS declared_width, max(strlen("diagnosisr2")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosisr2") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr3' AS column_name, 50 AS declared_width, max(strlen("diagnosisr3")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosisr3") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'diagnosisr4' AS column_name, 50 AS declared_width, max(strlen("diagnosisr4")) AS max_bytes, count(*) FILTER (WHERE strlen("diagnosisr4") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'units' AS column_name, 50 AS declared_width, max(strlen("units")) AS max_bytes, count(*) FILTER (WHERE strlen("units") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'department' AS column_name, 100 AS declared_width, max(strlen("department")) AS max_bytes, count(*) FILTER (WHERE strlen("department") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'unitamount' AS column_name, 100 AS declared_width, max(strlen("unitamount")) AS max_bytes, count(*) FILTER (WHERE strlen("unitamount") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'transferout' AS column_name, 100 AS declared_width, max(strlen("transferout")) AS max_bytes, count(*) FILTER (WHERE strlen("transferout") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'transferin' AS column_name, 100 AS declared_width, max(strlen("transferin")) AS max_bytes, count(*) FILTER (WHERE strlen("transferin") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'paymentin' AS column_name, 100 AS declared_width, max(strlen("paymentin")) AS max_bytes, count(*) FILTER (WHERE strlen("paymentin") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'adjustment' AS column_name, 100 AS declared_width, max(strlen("adjustment")) AS max_bytes, count(*) FILTER (WHERE strlen("adjustment") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'transferout2' AS column_name, 100 AS declared_width, max(strlen("transferout2")) AS max_bytes, count(*) FILTER (WHERE strlen("transferout2") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'outstanding' AS column_name, 100 AS declared_width, max(strlen("outstanding")) AS max_bytes, count(*) FILTER (WHERE strlen("outstanding") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'appointmentid' AS column_name, 100 AS declared_width, max(strlen("appointmentid")) AS max_bytes, count(*) FILTER (WHERE strlen("appointmentid") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'linenumber' AS column_name, 50 AS declared_width, max(strlen("linenumber")) AS max_bytes, count(*) FILTER (WHERE strlen("linenumber") > 50) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'patientinsuranceid' AS column_name, 100 AS declared_width, max(strlen("patientinsuranceid")) AS max_bytes, count(*) FILTER (WHERE strlen("patientinsuranceid") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'feeschedule' AS column_name, 100 AS declared_width, max(strlen("feeschedule")) AS max_bytes, count(*) FILTER (WHERE strlen("feeschedule") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'providerid' AS column_name, 100 AS declared_width, max(strlen("providerid")) AS max_bytes, count(*) FILTER (WHERE strlen("providerid") > 100) AS overflow_rows FROM stg_claims_transactions
    UNION ALL SELECT 'stg_claims_transactions' AS table_name, 'supervisingproviderid' AS column_name, 100 AS declared_width, max(strlen("supervisingproviderid")) AS max_bytes, count(*) FILTER (WHERE strlen("supervisingproviderid") > 100) AS overflow_rows FROM stg_claims_transactions
)
