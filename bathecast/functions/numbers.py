"""Column functions for parsing numbers and booleans and validating measurements."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from bathecast.catalog import MISSING_VALUE_SENTINEL
from bathecast.functions.text import normalize_token

# Restricting input to these characters rejects "7d", "NaN" and hexadecimal, which Spark's cast would accept.
_DECIMAL_CHARS_PATTERN = r"\A[0-9 .eE+\t\r\n-]++\z"

# Boolean strings used in stored predictions.
_TRUE_VALUES = ("true", "t", "yes", "y")
_FALSE_VALUES = ("false", "f", "no", "n")


def is_finite(value: Column) -> Column:
    """Return whether the value is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def decimal(text: Column) -> Column:
    """Parse like :func:`number`, but overflow to infinity. Apply :func:`finite` in a later step to parse only once."""
    return F.when(text.rlike(_DECIMAL_CHARS_PATTERN), text.try_cast("double"))


def number(text: Column) -> Column:
    """Parse a decimal string as a finite double, ignoring surrounding whitespace."""
    return F.when(text.rlike(_DECIMAL_CHARS_PATTERN), finite(text.try_cast("double")))


def parse_numbers(texts: Column) -> Column:
    """Parse each array element like :func:`number`, in two steps so that each is parsed only once."""
    return F.transform(F.transform(texts, decimal), finite)


def decimal_comma(text: Column, *, thousands_dots: bool = False) -> Column:
    """Parse a number that uses a comma as the decimal separator.

    With ``thousands_dots``, all dots are removed first, so ``1.234,5`` becomes 1234.5 and ``8.4`` becomes 84.
    """
    return number(normalize_decimal_separator(text, thousands_dots=thousands_dots))


def normalize_decimal_separator(
    text: Column, *, thousands_dots: bool = False
) -> Column:
    """Convert a string in :func:`decimal_comma` format to the format that :func:`number` expects."""
    return F.replace(
        F.replace(text, F.lit(".")) if thousands_dots else text, F.lit(","), F.lit(".")
    )


def germ_count(text: Column) -> Column:
    """Parse a lab bacteria count, stripping its unit. A censored result (``>2400``) is parsed as its bound."""
    count = decimal_comma(F.regexp_replace(text, "[^0-9.,-]", ""))
    return F.when(count >= 0, count)


def plausible(value: Column, signed: Column | bool) -> Column:
    """Replace missing-value sentinels with null, along with negative readings unless ``signed`` is true."""
    return F.when((value >= 0) | ((value > MISSING_VALUE_SENTINEL) & signed), value)


def clipped(value: Column, signed: Column | bool) -> Column:
    """Validate like :func:`plausible`, but clip invalid negative readings to 0. Sentinels still become null."""
    return plausible(value, signed).when(value > MISSING_VALUE_SENTINEL, 0.0)


def truth_value(text: Column, threshold: float = 0.5) -> Column:
    """Parse a case-insensitive boolean string, or a number that is true at or above ``threshold``."""
    token = normalize_token(text)
    return (
        F.when(token.isin(*_TRUE_VALUES), True)
        .when(token.isin(*_FALSE_VALUES), False)
        .otherwise(number(text) >= threshold)
    )


def sigmoid(margin: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + F.exp(-margin))
