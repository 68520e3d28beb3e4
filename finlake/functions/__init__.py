"""Column expressions shared by the operators (all JVM-side built-ins)."""

from finlake.functions.exprs import (
    PERIOD_COLUMN,
    blank_to_null,
    clean_text,
    is_blank_or_nan,
    period_columns,
    period_key_from_label,
    period_label,
    period_parts,
    provider_rank,
    round2,
    scale_fraction_pct,
    strip_ws,
    to_instant,
    utc_compact,
    utc_date,
)

__all__ = [
    "PERIOD_COLUMN",
    "blank_to_null",
    "clean_text",
    "is_blank_or_nan",
    "period_columns",
    "period_key_from_label",
    "period_label",
    "period_parts",
    "provider_rank",
    "round2",
    "scale_fraction_pct",
    "strip_ws",
    "to_instant",
    "utc_compact",
    "utc_date",
]
