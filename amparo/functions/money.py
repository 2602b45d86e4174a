"""Parsing and formatting of amounts in Brazilian reais (BRL)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    translate,
    trim,
    when,
)

from amparo.schemas import MONEY, MONEY_TOTAL

NO_BREAK_SPACE = "\u00a0"

# A number with optional sign and decimal point, in decimal or scientific notation.
_DIGITS = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_DECIMAL_PATTERN = rf"\A{_DIGITS}\z"
_SCIENTIFIC_PATTERN = rf"\A{_DIGITS}[eE]([+-]?[0-9]++)\z"

# Brazilian currency format, e.g. "-R$ 1.234,50". Only the integer part is required.
_BRL_PATTERN = (
    rf"\A-?(?:R\$[ {NO_BREAK_SPACE}]?)?"
    r"(?:[0-9]{1,3}(?:\.[0-9]{3})++|[0-9]++)(?:,[0-9]{1,2})?\z"
)


def parse_amount(text: Column) -> Column:
    """Parse a number as ``MONEY``, rounding half away from zero; null if invalid or on overflow."""
    trimmed = trim(text)
    # A cast would expand an exponent such as 1e-999999999 digit by digit, so short-circuit
    # exponents that are certain to underflow or overflow.
    exponent = regexp_extract(trimmed, _SCIENTIFIC_PATTERN, 1).try_cast("double")
    max_exponent = length(trimmed) + MONEY.precision
    return (
        when(trimmed.rlike(_DECIMAL_PATTERN), trimmed)
        .when(exponent.isNull(), lit(None))
        .when(trimmed.rlike(r"\A[+-]?[0.]++[eE]") | (exponent < -max_exponent), "0")
        .when(exponent <= max_exponent, trimmed)
        .try_cast(MONEY)
    )


def parse_brazilian_amount(text: Column) -> Column:
    """Parse an amount like ``R$ 1.234,50`` as ``MONEY``; null if invalid or on overflow."""
    trimmed = trim(text)
    normalized = translate(regexp_replace(trimmed, "[^0-9,-]", ""), ",", ".")
    return when(trimmed.rlike(_BRL_PATTERN), normalized).try_cast(MONEY)


def format_reais(amount: Column) -> Column:
    """Format an amount as Brazilian currency, e.g. ``-R$ 1.234,50``, with a no-break space."""
    return concat(
        when(amount < 0, "-").otherwise(""),
        lit(f"R${NO_BREAK_SPACE}"),
        translate(format_number(F.abs(amount), MONEY.scale), ",.", ".,"),
    )


def cast_total(amount: Column) -> Column:
    """Cast a sum to the widest money type, replacing the null of an empty sum with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)
