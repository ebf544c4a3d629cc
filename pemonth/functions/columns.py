"""Column expressions used across the package.

Everything here is a composition of ``pyspark.sql.functions`` so it stays inside
whole-stage code generation; there is no Python UDF anywhere in the package.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A ratio in a published file: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"
# A calendar date written yyyy-MM-dd and nothing else.
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Text a JSON reply may hold as a ratio: what a float parser reads as a finite
# number (sign, digits with optional fraction, optional exponent, padding).
NUMERIC_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark keeps the two apart, stored tables do not."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_blank(c) -> Column:
    """NULL or only white space."""
    c = _col(c)
    return c.isNull() | c.rlike(r"^\s*$")


def is_iso_date(c) -> Column:
    """A real calendar date written exactly yyyy-MM-dd (2019-02-30 is not)."""
    c = _col(c)
    return (c.rlike(ISO_DATE) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()).eqNullSafe(True)


def parse_iso_date(c) -> Column:
    c = _col(c)
    return F.when(is_iso_date(c), F.try_to_date(c, "yyyy-MM-dd"))


def is_plain_decimal(c) -> Column:
    return _col(c).rlike(PLAIN_DECIMAL).eqNullSafe(True)


def parse_plain_decimal(c) -> Column:
    c = _col(c)
    return F.when(is_plain_decimal(c), F.trim(c).cast("double"))


def round_half_even(x, places: int) -> Column:
    """Round a double half to even, as NumPy does: rint(x * 10^p) / 10^p."""
    scale = float(10 ** places)
    return F.rint(_col(x) * F.lit(scale)) / F.lit(scale)


def eps_from_doubles(close, pe) -> Column:
    """Implied EPS from unrounded doubles: close / pe to 4 places, half even,
    only where the ratio is a positive number."""
    close, pe = _col(close), nan_to_null(pe)
    return F.when(pe > 0, round_half_even(close / pe, 4))


def eps_from_decimals(close, pe) -> Column:
    """Implied EPS from stored decimals, exact: the quotient keeps 23 places
    before rounding half to even to 4, so no tie is decided by a truncated digit."""
    close, pe = _col(close), _col(pe)
    quotient = close.cast("decimal(12,2)") / pe.cast("decimal(20,2)")
    return F.when(pe > 0, F.bround(quotient, 4))


def null_safe_differs(a, b) -> Column:
    """True when the values differ; two NULLs are equal, one NULL differs."""
    return ~_col(a).eqNullSafe(_col(b))


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")


def local_wall_clock(instant, tz) -> Column:
    """Wall-clock time of a UTC instant in the zone named by ``tz``."""
    return F.convert_timezone(None, _col(tz), _col(instant))


def utc_month(instant) -> Column:
    """First day of the UTC calendar month of an instant."""
    return month_start(F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(instant))))


def utc_instant(value: dt.datetime | dt.date) -> Column:
    """A timestamp literal for an instant, independent of the session zone."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        text = value.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%f") + "Z"
    else:
        text = value.isoformat() + "T00:00:00Z"
    return F.lit(text).cast("timestamp")
