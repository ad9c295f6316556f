"""Safe typing of raw extract text, label standardization and demographic bands.

The raw extracts are all text and dirty: regional dates, offsets, thousands separators,
exponents, `n/a` and blanks all occur. Each parser accepts one strict shape and turns anything
else into NULL, so a bad value never fails a job and never silently becomes a wrong number.
All of them are native Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shapes of raw text.
# A time: yyyy-MM-dd, optionally T or one space and HH:mm:ss, optionally a trailing Z
# (the Z carries no zone meaning; the value is a local wall-clock time).
TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}:[0-9]{2})?Z?\z"
# A day: text that begins with yyyy-MM-dd.
DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
# Money and other plain decimals: optional minus, digits, optional dot and digits.
DECIMAL_PATTERN = r"^-?[0-9]+([.][0-9]+)?\z"
# Whole numbers: optional minus and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"

# Label used for a missing collection method or transaction type.
UNSPECIFIED_LABEL = "UNSPECIFIED / RECONCILING"

# Marital status codes and their readable labels; anything else is Unknown.
MARITAL_LABELS = {"M": "Married", "S": "Single", "D": "Divorced"}

# Age bands as (label, lowest age, highest age); ages above the last bound fall in "65+".
AGE_BANDS = [("0-17", 0, 17), ("18-34", 18, 34), ("35-49", 35, 49), ("50-64", 50, 64)]
OLDEST_BAND = "65+"
UNKNOWN = "Unknown"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_time(c: str | Column) -> Column:
    """Text to timestamp_ntz when it has the accepted time shape and is a real time, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(TIME_PATTERN), F.regexp_replace(t, "Z$", "").try_cast("timestamp_ntz"))


def valid_day(c: str | Column) -> Column:
    """Text to date when it begins with a real yyyy-MM-dd date, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DAY_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def money(c: str | Column) -> Column:
    """Plain decimal text to decimal(18,2), rounded half up; any other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(18,2)"))


def numeric_result(c: str | Column) -> Column:
    """Plain decimal text to decimal(18,4), rounded half up; any other text is NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("decimal(18,4)"))


def int_value(c: str | Column) -> Column:
    """Whole-number text within int range to int, else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def label_key(c: str | Column) -> Column:
    """Grouping key for a label compared ignoring case and trailing spaces."""
    return F.upper(F.rtrim(_col(c)))


def type_is(c: str | Column, value: str) -> Column:
    """True when a code-like label equals `value` after trimming, ignoring case."""
    return F.upper(F.trim(_col(c))) == F.lit(value.upper())


def standardize_label(c: str | Column, fallback: str = UNSPECIFIED_LABEL) -> Column:
    """Upper-cased label without trailing spaces; NULL or empty becomes the fallback."""
    key = label_key(c)
    return F.when(key.isNull() | (key == ""), F.lit(fallback)).otherwise(key)


def blank_to_null(c: str | Column) -> Column:
    """Empty or white-space-only text becomes NULL; other text is unchanged."""
    col = _col(c)
    return F.when(col.rlike(r"^\s*$"), F.lit(None).cast("string")).otherwise(col)


def decode_marital(c: str | Column) -> Column:
    """Single-letter marital code (trimmed, any case) to its label, else Unknown."""
    code = F.upper(F.trim(_col(c)))
    expr = F.lit(UNKNOWN)
    for key, label in reversed(list(MARITAL_LABELS.items())):
        expr = F.when(code == key, F.lit(label)).otherwise(expr)
    return expr


def completed_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years from `birth` to `on`; a year completes on the birthday (Feb 29 on Mar 1)."""
    b, d = _col(birth), _col(on)
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b)))
    return (F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def age_band(age: str | Column) -> Column:
    """Age band label; NULL or negative ages are Unknown."""
    a = _col(age)
    expr = F.when(a.isNull() | (a < 0), F.lit(UNKNOWN))
    for label, low, high in AGE_BANDS:
        expr = expr.when(a.between(low, high), F.lit(label))
    return expr.otherwise(F.lit(OLDEST_BAND))


def birth_cohort(birth: str | Column) -> Column:
    """Five-year birth cohort such as '1995-1999'; Unknown without a birth date."""
    start = (F.floor(F.year(_col(birth)) / 5) * 5).cast("int")
    return F.when(_col(birth).isNull(), F.lit(UNKNOWN)).otherwise(
        F.concat(start.cast("string"), F.lit("-"), (start + 4).cast("string")))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def ratio_half_up(numerator: str | Column, denominator: str | Column, scale: int,
                  precision: int = 18) -> Column:
    """numerator / denominator rounded half up (away from zero) to `scale` places, exactly.

    Spark's decimal division rounds at a scale that shrinks as operand precision grows, so
    rounding that result again could move a value that lies just below a half-way point. Here
    the quotient is a floor division of exact decimals (`a - a % b` is a multiple of `b`), so
    no intermediate rounding happens. NULL when the denominator is zero or NULL.
    """
    n = _col(numerator).cast("decimal(30,4)")
    d = _col(denominator).cast("decimal(30,4)")
    a = F.abs(n) * F.lit(2 * 10 ** scale) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    units = ((a - a % b) / b).cast("decimal(28,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -units).otherwise(units)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale else F.lit(Decimal(1))
    return F.when(d.isNotNull() & (d != 0) & n.isNotNull(),
                  (signed * unit).cast(f"decimal({precision},{scale})"))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """100 * numerator / denominator as decimal(18,2), rounded half up; NULL on a zero base."""
    return ratio_half_up(_col(numerator).cast("decimal(30,4)") * F.lit(100), denominator, 2)
