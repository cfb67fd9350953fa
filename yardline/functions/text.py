"""Text handling for dirty feeds, all as built-in (JVM, codegen) expressions.

Nothing here is a Python UDF: every helper returns a ``Column`` built from
``pyspark.sql.functions``, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strings a CSV reader of the pandas family treats as missing by default,
# compared exactly (case and spaces significant). The empty string is first.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# An integer is an optional minus sign and digits; a decimal may add a point
# and digits. No spaces, plus signs or exponents. ``\z`` is the true end of
# input (``$`` would also accept a trailing newline).
INTEGER_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs and NBSP stay."""
    return F.trim(_col(c), F.lit(" "))


def canonical(c: Column | str) -> Column:
    """Canonical code: upper-cased after stripping ASCII spaces."""
    return F.upper(strip_spaces(c))


def is_missing(c: Column | str) -> Column:
    """True for null or a missing-value token."""
    c = _col(c)
    return c.isNull() | c.isin(*MISSING_TOKENS)


def present(c: Column | str) -> Column:
    """The value, or null where it is missing."""
    c = _col(c)
    return F.when(~is_missing(c), c)


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an optional minus sign and digits."""
    return _col(c).rlike(INTEGER_PATTERN)


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is an integer, optionally followed by a point and digits."""
    return _col(c).rlike(DECIMAL_PATTERN)


def parse_int(c: Column | str) -> Column:
    """Strict integer parse: null unless the text is an in-range 32-bit integer."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("int"))


def parse_long(c: Column | str) -> Column:
    """Strict integer parse into 64 bits."""
    c = _col(c)
    return F.when(is_integer_text(c), c.try_cast("bigint"))


def parse_double(c: Column | str) -> Column:
    """Strict decimal parse into a double."""
    c = _col(c)
    return F.when(is_decimal_text(c), c.try_cast("double"))
