"""Column expressions for strict parsing of delimited text.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits and nothing else.
SIGNED_DIGITS = r"[+-]?[0-9]+"

# Characters from U+0000 to U+0020: space, tab, CR, LF and the other controls.
CONTROL_OR_SPACE = r"[\x00-\x20]"


def is_int_text(c: Column) -> Column:
    """True when ``c`` is exactly an optionally signed decimal integer."""
    return c.rlike(rf"\A{SIGNED_DIGITS}\z")


def int32_text(c: Column) -> Column:
    """``c`` as int when it is a signed decimal within the 32-bit range, else NULL.

    The regex rules out the spaces, ``+5.0`` and other spellings a cast would
    accept; ``try_cast`` turns out-of-range values into NULL instead of failing.
    """
    return F.when(is_int_text(c), c.try_cast("int"))


def int64_text(c: Column) -> Column:
    """``c`` as bigint when it is a signed decimal within the 64-bit range, else NULL."""
    return F.when(is_int_text(c), c.try_cast("bigint"))


def strip_controls(c: Column) -> Column:
    """Remove every character up to U+0020 from both ends (``trim`` only removes spaces)."""
    return F.regexp_replace(c, rf"\A{CONTROL_OR_SPACE}+|{CONTROL_OR_SPACE}+\z", "")


def space_tokens(line: Column) -> Column:
    """Split a line at every single space, like Java's ``String.split(" ")``.

    Trailing spaces are dropped first, so trailing empty tokens vanish while
    leading and inner empty tokens stay; an empty line gives one empty token
    and a non-empty line of only spaces gives none.
    """
    trimmed = F.rtrim(line)
    all_spaces = (F.length(line) > 0) & (F.length(trimmed) == 0)
    return F.when(all_spaces, F.array().cast("array<string>")).otherwise(F.split(trimmed, " ", -1))
