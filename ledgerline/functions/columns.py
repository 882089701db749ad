"""Scalar column functions used by the cleaning jobs and the requests.

Each returns a ``Column`` built from Spark's own functions, so it stays JVM-side and inside
whole-stage codegen. None depends on session settings: ANSI-sensitive steps use explicit casts
and the ``try_`` functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.schemas import MONEY

ColumnOrName = Column | str

# The end of an ISO-8601 time that says its offset from UTC.
ISO_OFFSET = r"[T ][0-9:.]+ ?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cast_to_string(c: ColumnOrName) -> Column:
    """A number as its decimal text; null stays null."""
    return _col(c).cast("string")


def default_if_null(c: ColumnOrName, default: str = "99999") -> Column:
    """The value as text, or ``default`` when null (the branch ZIP rule)."""
    return F.coalesce(_col(c).cast("string"), F.lit(default))


def title_case(c: ColumnOrName) -> Column:
    """First character of each space-separated word upper case, the rest lower case."""
    return F.initcap(_col(c))


def lower_case(c: ColumnOrName) -> Column:
    return F.lower(_col(c))


def format_phone(c: ColumnOrName) -> Column:
    """Ten characters become ``(XXX)XXX-XXXX``; no length check, null stays null."""
    s = _col(c).cast("string")
    return F.concat(
        F.lit("("), F.substring(s, 1, 3), F.lit(")"), F.substring(s, 4, 3), F.lit("-"), F.substring(s, 7, 4)
    )


def format_local_phone(c: ColumnOrName, area_code: str = "880") -> Column:
    """A seven-digit local number becomes ``(880)XXX-XXXX``; no length check, null stays null."""
    s = _col(c).cast("string")
    return F.concat(F.lit(f"({area_code})"), F.substring(s, 1, 3), F.lit("-"), F.substring(s, 4, 4))


def full_address(street: ColumnOrName, apartment: ColumnOrName) -> Column:
    """Street and apartment joined by ``', '``, skipping null parts; two nulls give ``''``."""
    return F.concat_ws(", ", _col(street), _col(apartment))


def date_key(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """``YYYYMMDD`` text with month and day zero-padded; null when any part is null.

    An impossible date such as 30 February keeps its key.
    """
    return F.concat(
        _col(year).cast("string"),
        F.lpad(_col(month).cast("string"), 2, "0"),
        F.lpad(_col(day).cast("string"), 2, "0"),
    )


def calendar_date(year: ColumnOrName, month: ColumnOrName, day: ColumnOrName) -> Column:
    """The calendar date of the parts; null when a part is null or the date does not exist."""
    y, m, d = (_col(x).try_cast("int") for x in (year, month, day))
    # Checked arithmetically (no text round trip): the month's last day bounds the day. The
    # conjunction stops at the first false test, so make_date only sees valid years and months.
    month_days = F.dayofmonth(F.last_day(F.make_date(y, m, F.lit(1))))
    valid = y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= month_days)
    return F.when(valid, F.make_date(y, m, d))


def money(c: ColumnOrName) -> Column:
    """An amount as ``decimal(18,2)``, rounded to cents half away from zero."""
    return _col(c).cast(MONEY)


def iso_instant(c: ColumnOrName) -> Column:
    """ISO-8601 text with an offset, read as an instant; null when it does not parse."""
    return F.when(_col(c).rlike(ISO_OFFSET), _col(c).try_cast("timestamp"))


def fold_type(c: ColumnOrName) -> Column:
    """First letter upper case, the rest lower case: ``'HEALTHCARE'`` gives ``'Healthcare'``."""
    s = _col(c)
    return F.concat(F.upper(F.substring(s, 1, 1)), F.lower(F.substring(s, 2, 1 << 30)))


def normalize_zip(c: ColumnOrName) -> Column:
    """A ZIP trimmed, then left-padded with ``'0'`` to five characters; longer values unchanged."""
    t = F.trim(_col(c).cast("string"))
    return F.when(F.length(t) < 5, F.lpad(t, 5, "0")).otherwise(t)


def valid_zip(c: ColumnOrName) -> Column:
    """A typed ZIP, trimmed: five digits as they are, four digits padded with ``'0'``, else null."""
    t = F.trim(_col(c))
    return (
        F.when(t.rlike("^[0-9]{5}$"), t)
        .when(t.rlike("^[0-9]{4}$"), F.concat(F.lit("0"), t))
    )


def ssn_suffix(c: ColumnOrName) -> Column:
    """The last four characters of the SSN's decimal text."""
    return F.right(_col(c).cast("string"), F.lit(4))


def rate_pct(part: ColumnOrName, other: ColumnOrName) -> Column:
    """``part / (part + other) * 100`` as double; null when the denominator is 0 or null."""
    p, o = _col(part), _col(other)
    total = p + o
    return F.when(total > 0, p.cast("double") / total.cast("double") * F.lit(100.0))
