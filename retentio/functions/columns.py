"""Column expressions shared by every job.

Everything here returns a ``pyspark.sql.Column`` built from built-in functions, so it
stays inside whole-stage code generation and works the same on batch and streaming
DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of text values: space, tab, line breaks and the
# no-break space that some CRM exports put around category levels.
WHITESPACE = " \t\n\r\u00a0"

# A plain decimal number: digits with an optional decimal point, nothing else.
PLAIN_DECIMAL_PATTERN = r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"

# Churn label text values that mean "churned", after trimming and case folding.
CHURN_YES_VALUES = ("yes", "1")


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Strip surrounding white space (including no-break spaces), keep case and inner text."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def plain_decimal(c: str | Column) -> Column:
    """Read trimmed text as a plain decimal number; anything else becomes null."""
    t = clean_text(c)
    return F.when(t.rlike(PLAIN_DECIMAL_PATTERN), t.try_cast("double"))


def churn_flag(c: str | Column = "Churn") -> Column:
    """1 when the churn text, trimmed and case-folded, says the customer left; else 0."""
    return F.when(F.lower(clean_text(c)).isin(*CHURN_YES_VALUES), 1).otherwise(0).cast("int")


def normalise_id(c: str | Column = "customerID") -> Column:
    """Customer key as used for matching: trimmed and upper-cased."""
    return F.upper(clean_text(c))


def usable_score(c: str | Column = "churn_probability") -> Column:
    """True when a score is present and a number (not null, not NaN)."""
    x = col_of(c)
    return x.isNotNull() & ~F.isnan(x)


def nan_to_null(c: str | Column) -> Column:
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def flag(cond: Column) -> Column:
    """1 when the condition holds, 0 otherwise, also when it is unknown (null)."""
    return F.when(cond, 1).otherwise(0).cast("int")


def hash_unit(seed_text: str, key: str | Column) -> Column:
    """Integer value of the first 8 hex digits of md5('<seed_text><key>').

    The same number comes out of any engine with md5, so seeded orders and draws do
    not depend on partitioning or on a random number generator.
    """
    digest = F.md5(F.concat(F.lit(seed_text), col_of(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def risk_tier(p: str | Column, low_max: float = 0.3, medium_max: float = 0.6) -> Column:
    """'low' up to low_max, 'medium' up to medium_max, else 'high'; null stays null."""
    x = col_of(p)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(x <= low_max, "low")
        .when(x <= medium_max, "medium")
        .otherwise("high")
    )


def digamma_int(x: str | Column) -> Column:
    """Digamma of a positive number, as a column expression.

    Shifts the argument up by six with the recurrence psi(x) = psi(x + 1) - 1/x and
    then uses the asymptotic series, accurate to about 1e-12 for x >= 1.
    """
    v = col_of(x).cast("double")
    z = v + 6.0
    inv = 1.0 / z
    inv2 = inv * inv
    series = F.log(z) - 0.5 * inv - inv2 * (
        1.0 / 12 - inv2 * (1.0 / 120 - inv2 * (1.0 / 252 - inv2 * (1.0 / 240 - inv2 / 132)))
    )
    shift = sum((1.0 / (v + float(j)) for j in range(6)), F.lit(0.0))
    return series - shift


def round_half_up(c: str | Column, scale: int) -> Column:
    """Half-up rounding of a double through an exact decimal of its shortest text."""
    return F.round(col_of(c).cast("decimal(38,12)"), scale).cast("double")
