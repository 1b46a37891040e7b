"""Scalar column expressions.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; no Python runs per row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits, optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$"

# Eras used to compare revisions before, during and after the pandemic.
# Each era runs from its start date (inclusive) up to the next era's start.
DEFAULT_ERAS: tuple[tuple[str, str | None], ...] = (
    ("Pre-COVID (2015-2019)", None),
    ("COVID Era (2020-2021)", "2020-01-01"),
    ("Post-COVID (2022+)", "2022-01-01"),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pct_of(diff: Column | str, base: Column | str) -> Column:
    """``diff / base * 100``; null when either side is null or the base is 0."""
    return F.try_divide(_col(diff), _col(base)) * F.lit(100.0)


def probe_date(obs_month: Column | str, horizon: int = 0, day: int = 7) -> Column:
    """The as-of date that reads a month's value ``horizon`` months after its
    first probe: the ``day``-th of the month after ``obs_month``, plus
    ``horizon`` months."""
    return F.date_add(F.add_months(F.trunc(_col(obs_month), "month"), 1 + horizon), day - 1)


def strip_text(c: Column | str) -> Column:
    """Remove white space (including Unicode spaces) at both ends."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def finite_number(text: Column | str) -> Column:
    """Parse trimmed text as a finite decimal number, else null.

    ``.``, empty text, ``NaN``, ``inf``, thousands separators and any other
    text are missing values.
    """
    t = strip_text(text)
    value = F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def series_supersector(series_id: Column | str) -> Column:
    """Two-digit supersector code of a series id, or null when it has none.

    National ids carry it in characters 4-5, state and area ids in 11-12
    (the start of their industry code); the headline total belongs to 00.
    """
    s = _col(series_id)
    return (
        F.when(s.startswith("CEU"), F.substring(s, 4, 2))
        .when(s.startswith("SMU"), F.substring(s, 11, 2))
        .when(s == F.lit("PAYNSA"), F.lit("00"))
    )


def state_code(series_id: Column | str) -> Column:
    """Two-digit state code of a state or area series id (characters 4-5)."""
    s = _col(series_id)
    return F.when(s.startswith("SMU"), F.substring(s, 4, 2))


def _as_date(value: str | dt.date) -> Column:
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def era_label(obs_date: Column | str, eras: Sequence[tuple[str, str | None]] = DEFAULT_ERAS) -> Column:
    """Label of the era a date falls in; eras are (label, start) in time order."""
    d = _col(obs_date)
    expr = None
    for label, start in reversed(eras):
        cond = F.lit(True) if start is None else d >= _as_date(start)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def era_order(obs_date: Column | str, eras: Sequence[tuple[str, str | None]] = DEFAULT_ERAS) -> Column:
    """1-based position of the era a date falls in."""
    d = _col(obs_date)
    expr = None
    for pos, (_, start) in reversed(list(enumerate(eras, start=1))):
        cond = F.lit(True) if start is None else d >= _as_date(start)
        expr = F.when(cond, F.lit(pos)) if expr is None else expr.when(cond, F.lit(pos))
    return expr


def quarter_label(d: Column | str) -> Column:
    """Quarter label such as ``Q2 2020``."""
    return F.date_format(_col(d), "QQQ yyyy")


def month_name(month_number: Column | str) -> Column:
    """Three-letter English month name for a month number 1-12."""
    return F.date_format(F.make_date(F.lit(2000), _col(month_number), F.lit(1)), "MMM")


def safe_correlation(y: Column | str, x: Column | str, tolerance: float = 0.0) -> Column:
    """Pearson correlation as an aggregate; null (never an error) when either
    side is constant or there are fewer than two pairs.

    A side is constant when its largest and smallest value differ by at most
    ``tolerance``; its variance would not tell, since merged sums are rounded."""
    y, x = _col(y), _col(x)
    denom = F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))
    r = F.try_divide(F.regr_sxy(y, x), F.when(denom > 0, denom))
    # Rounding can push |r| a hair above 1.  least/greatest skip nulls, so the
    # clamp is applied only to a defined value.
    clamped = F.when(r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    paired = [F.when(y.isNotNull() & x.isNotNull(), side) for side in (y, x)]
    varies = [F.max(side) - F.min(side) > tolerance for side in paired]
    return F.when((F.regr_count(y, x) >= 2) & varies[0] & varies[1], clamped)
