"""Column expressions shared by the operators (all JVM-side built-ins)."""

from vintagelens.functions.columns import (
    era_label,
    finite_number,
    month_name,
    pct_of,
    probe_date,
    quarter_label,
    safe_correlation,
    series_supersector,
    state_code,
    strip_text,
)

__all__ = [
    "era_label",
    "finite_number",
    "month_name",
    "pct_of",
    "probe_date",
    "quarter_label",
    "safe_correlation",
    "series_supersector",
    "state_code",
    "strip_text",
]
