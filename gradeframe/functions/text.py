"""Column expressions over text fields as the course tools write them.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction, or a bare fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"

# Practical section inside a gradebook section text, e.g. ``CRS101-F-PRA0101-20229``.
PRACTICAL_PATTERN = r"F-(PRA[0-9]{4})-2022"

# Six-digit assignment id in parentheses inside a gradebook header, e.g. ``Quiz 1.5 (123456)``.
ASSIGNMENT_ID_PATTERN = r"\(([0-9]{6})\)"


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(s) -> Column:
    """Text read as a decimal number; null when it is not one."""
    s = _c(s)
    return F.when(s.rlike(DECIMAL_PATTERN), s.try_cast("double"))


def parse_percent(s) -> Column:
    """``'87.5%'`` -> 0.875. One trailing ``%`` is removed, then a decimal number is
    divided by 100; anything else is null."""
    body = F.regexp_replace(_c(s), r"%\z", "")
    return parse_decimal(body) / F.lit(100.0)


def parse_percent_digits(s) -> Column:
    """Percent read from its digits only: every non-digit is dropped and the
    integer divided by 100, so ``'87.5%'`` -> 8.75 and ``'-5%'`` -> 0.05."""
    digits = F.regexp_replace(_c(s), "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.cast("double") / F.lit(100.0))


def format_id(x) -> Column:
    """A numeric id as plain decimal digits (no exponent, no ``.0``); null stays null."""
    return _c(x).cast("long").cast("string")


def extract_practical(section) -> Column:
    """First practical code in a section text; null for lecture-only sections."""
    return F.nullif(F.regexp_extract(_c(section), PRACTICAL_PATTERN, 1), F.lit(""))


def is_present(text) -> Column:
    """Attendance mark as typed: true for a number equal to 1, ``true`` in any case,
    or text starting with ``y``/``Y``. No trimming; anything else, null included, is false."""
    t = _c(text)
    return F.coalesce(
        (~t.rlike("[dfxpDFXP]") & (t.try_cast("double") == F.lit(1.0)))  # 1d, 1f and 0x1p0 are no numbers here
        | (F.lower(t) == F.lit("true"))
        | t.startswith("y")
        | t.startswith("Y"),
        F.lit(False),
    )


def assignment_id(header) -> Column:
    """Six-digit id of the first ``(dddddd)`` group in a header; null if none."""
    return F.nullif(F.regexp_extract(_c(header), ASSIGNMENT_ID_PATTERN, 1), F.lit(""))


def strip_parentheses(s) -> Column:
    """Remove one enclosing pair of parentheses: ``'(123456)'`` -> ``'123456'``."""
    s = _c(s)
    inner = s.substr(F.lit(2), F.length(s) - F.lit(2))
    return F.when(s.startswith("(") & s.endswith(")") & (F.length(s) >= 2), inner).otherwise(s)
