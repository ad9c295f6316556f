"""Column expressions shared by all operators: safe parsing of raw text, labels and bands."""

from carelake.functions.parsing import (
    age_band,
    birth_cohort,
    blank_to_null,
    completed_years,
    decode_marital,
    int_value,
    label_key,
    money,
    month_start,
    numeric_result,
    percent,
    ratio_half_up,
    standardize_label,
    type_is,
    valid_day,
    valid_time,
)
