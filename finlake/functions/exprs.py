"""Reusable column expressions.

Everything here builds Catalyst expressions from ``pyspark.sql.functions`` so the
work stays inside whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide statement period columns: yYYYY for a year, yYYYY_qN for a quarter.
PERIOD_COLUMN = re.compile(r"^y(\d{4})(?:_q([1-4]))?$")

# Label of an annual period ("Năm" is Vietnamese for year), as providers report it.
ANNUAL_SUFFIX = "Năm"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, newlines)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def blank_to_null(c: str | Column) -> Column:
    """Stripped text, or null when nothing is left."""
    s = strip_ws(c)
    return F.when(s != "", s)


def is_blank_or_nan(c: str | Column) -> Column:
    """True for null, blank, or the text 'nan' in any case (a lost float NaN)."""
    s = F.lower(strip_ws(c))
    return F.coalesce(s.isin("", "nan"), F.lit(True))


def clean_text(c: str | Column, default: str | Column = "N/A",
               missing: Sequence[str] = ("", "nan", "<na>", "none", "null")) -> Column:
    """Trimmed display text, or ``default`` for null and placeholder values."""
    s = strip_ws(c)
    bad = F.coalesce(F.lower(s).isin(*missing), F.lit(True))
    dflt = default if isinstance(default, Column) else F.lit(default)
    return F.when(bad, dflt).otherwise(s)


def round2(c: str | Column) -> Column:
    """Round half away from zero to two places, on the binary value.

    ``round(x * 100, 0) / 100`` agrees with C-style rounding where a plain
    ``round(x, 2)`` would round the shortest decimal text instead; adding 0.0
    turns a negative zero into zero.
    """
    return F.round(_col(c) * 100, 0) / 100 + F.lit(0.0)


def to_instant(c: str | Column) -> Column:
    """ISO-8601 text (with offset) to a timestamp; unparsable text gives null."""
    return _col(c).try_cast("timestamp")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_compact(ts: str | Column) -> Column:
    """An instant formatted as yyyyMMddHHmmss in UTC, whatever the session time zone."""
    return F.date_format(F.to_utc_timestamp(_col(ts), F.current_timezone()), "yyyyMMddHHmmss")


def provider_rank(c: str | Column, order: Sequence[str]) -> Column:
    """Position of a provider in a priority list (1-based); unknown providers last."""
    pos = F.array_position(F.array(*[F.lit(p) for p in order]), _col(c))
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)).cast("int")


def period_parts(name: str) -> tuple[int, int | None] | None:
    """(year, quarter) of a wide period column name, or None if it is not one."""
    m = PERIOD_COLUMN.match(name)
    if not m:
        return None
    return int(m.group(1)), (int(m.group(2)) if m.group(2) else None)


def period_label(name: str) -> str:
    """Report label of a wide period column: 'YYYY-Năm' or 'YYYY-Qn'."""
    year, quarter = period_parts(name)
    return f"{year}-Q{quarter}" if quarter else f"{year}-{ANNUAL_SUFFIX}"


def period_columns(columns: Iterable[str], first_year: int | None = None) -> list[str]:
    """The wide period columns among ``columns``, in their order, from ``first_year`` on."""
    out = []
    for c in columns:
        parts = period_parts(c)
        if parts and (first_year is None or parts[0] >= first_year):
            out.append(c)
    return out


def period_key_from_label(label: str | Column) -> Column:
    """year × 10 + quarter for 'YYYY-Qn' labels, year × 10 + 5 for annual labels."""
    lab = _col(label)
    year = F.regexp_extract(lab, r"^(\d{4})", 1)
    quarter = F.regexp_extract(lab, r"[Qq]([1-4])", 1)
    return (F.when(year != "", year.cast("int") * 10
                   + F.when(quarter != "", quarter.cast("int")).otherwise(F.lit(5))))


def scale_fraction_pct(c: str | Column) -> Column:
    """Read a ratio as percent: values in [-1, 1] other than 0 are fractions, × 100."""
    x = _col(c)
    return F.when((x >= -1) & (x <= 1) & (x != 0), x * 100).otherwise(x)
