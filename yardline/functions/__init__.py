"""Column expressions shared by the plans: text canonicalization and lenient parsing."""

from yardline.functions.text import (
    MISSING_TOKENS,
    canonical,
    is_missing,
    present,
    parse_double,
    parse_int,
    parse_long,
    strip_spaces,
    is_integer_text,
    is_decimal_text,
)

__all__ = [
    "MISSING_TOKENS",
    "canonical",
    "is_missing",
    "present",
    "parse_double",
    "parse_int",
    "parse_long",
    "strip_spaces",
    "is_integer_text",
    "is_decimal_text",
]
