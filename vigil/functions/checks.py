"""Column checks: boolean Column builders that a function rule can name.

Every check maps a column to a nullable boolean Column and stays inside the
JVM (regular expressions, trims, date arithmetic), so a validation run keeps
whole-stage code generation.  Three-valued checks return NULL for a NULL
input; ``not_blank`` never returns NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Plausible e-mail shape: local part of letters, digits and ._%+-, an @, a
# domain of letters, digits, dots and hyphens, a dot and two or more letters.
# \A and \z anchor the whole string (Java's $ would accept a trailing newline).
EMAIL_SHAPE_PATTERN = r"\A[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# Strict e-mail syntax, ASCII only: at most 254 characters in all and 64 before
# the @; the local part is dot-separated non-empty atoms of letters, digits and
# !#$%&'*+/=?^_`{|}~- ; the domain is two or more labels of 1-63 letters,
# digits or inner hyphens, the last label letters only.
_ATOM = r"[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = r"[A-Za-z0-9](?:[A-Za-z0-9-]{0,61}[A-Za-z0-9])?"
EMAIL_SYNTAX_PATTERN = (
    r"\A(?=[^@]{1,64}@)(?=[\x00-\x7F]{1,254}\z)"
    + _ATOM + r"(?:\." + _ATOM + r")*@(?:" + _LABEL + r"\.)+[A-Za-z]{1,63}\z"
)

# Social security number shape: three digits, two digits, four digits.
SSN_PATTERN = r"\A[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def not_blank(c: Column) -> Column:
    """True when the value is present and not empty after trimming spaces.

    Only U+0020 is trimmed; tabs and other white space count as content.
    """
    return F.coalesce(c.isNotNull() & (F.trim(c.cast("string")) != F.lit("")), F.lit(False))


def email_format(c: Column) -> Column:
    """Plausible e-mail shape; NULL for NULL."""
    return c.cast("string").rlike(EMAIL_SHAPE_PATTERN)


def phone_format(c: Column, prefix: str = "06", digits: int = 8) -> Column:
    """A mobile number: the prefix and exactly ``digits`` ASCII digits, nothing else."""
    return c.cast("string").rlike(r"\A" + prefix + "[0-9]{" + str(digits) + r"}\z")


def freshness(c: Column, as_of: dt.date | dt.datetime, years: int = 1) -> Column:
    """True when the date lies on or after ``as_of`` minus ``years`` calendar years.

    From 29 February the year step lands on 28 February; dates after ``as_of``
    pass.  Text that is not a date gives NULL.
    """
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return c.try_cast("date") >= F.add_months(F.lit(day), -12 * years)


def email_syntax(c: Column) -> Column:
    """Strict e-mail syntax; NULL for NULL."""
    return c.cast("string").rlike(EMAIL_SYNTAX_PATTERN)


def ssn_format(c: Column) -> Column:
    """Three, two and four digits joined by hyphens; NULL for NULL."""
    return c.cast("string").rlike(SSN_PATTERN)


def full_match(c: Column, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (case-sensitive)."""
    body = pattern
    if body.startswith("^"):
        body = body[1:]
    if body.endswith("$") and not body.endswith("\\$"):
        body = body[:-1]
    return c.cast("string").rlike(r"\A(?:" + body + r")\z")


@dataclass(frozen=True)
class CheckContext:
    """What a check may depend on besides its column."""

    as_of: dt.datetime


CheckBuilder = Callable[[Column, CheckContext], Column]

#: The function rules the validator knows by name.
BUILTIN_CHECKS: dict[str, CheckBuilder] = {
    "NOT_BLANK": lambda c, ctx: not_blank(c),
    "VALID_EMAIL": lambda c, ctx: email_format(c),
    "VALID_MOBILE": lambda c, ctx: phone_format(c),
    "MAX_ONE_YEAR_OLD": lambda c, ctx: freshness(c, ctx.as_of),
    "IS_EMAIL": lambda c, ctx: email_syntax(c),
}


class CheckRegistry:
    """Resolves a rule's function name to a Column builder.

    Built-in checks come first, then checks registered on the registry, then
    boolean functions registered in the Spark session (SQL functions created
    with ``CREATE TEMPORARY FUNCTION`` or pandas UDFs registered with
    ``spark.udf.register``), called through ``call_function``.
    """

    def __init__(self, spark: SparkSession | None = None, builtins: bool = True) -> None:
        self._spark = spark
        self._checks: dict[str, CheckBuilder] = dict(BUILTIN_CHECKS) if builtins else {}

    def register(self, name: str, builder: CheckBuilder) -> None:
        self._checks[name.strip().upper()] = builder

    def _session_function(self, name: str) -> bool:
        if self._spark is None:
            return False
        try:
            return bool(self._spark.catalog.functionExists(name))
        except Exception:
            return False

    def known(self, name: str | None) -> bool:
        if name is None:
            return False
        key = name.strip().upper()
        return key in self._checks or self._session_function(name.strip())

    def build(self, name: str, c: Column, ctx: CheckContext) -> Column:
        key = name.strip().upper()
        if key in self._checks:
            return self._checks[key](c, ctx)
        if self._session_function(name.strip()):
            return F.call_function(name.strip(), c).cast("boolean")
        raise KeyError(f"unknown check function {name!r}")
