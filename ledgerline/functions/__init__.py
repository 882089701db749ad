"""Column expressions: text formats, keys, dates, money and rates. All run inside Spark's codegen."""

from ledgerline.functions.columns import (
    calendar_date,
    cast_to_string,
    date_key,
    default_if_null,
    fold_type,
    format_local_phone,
    format_phone,
    full_address,
    iso_instant,
    lower_case,
    money,
    normalize_zip,
    rate_pct,
    ssn_suffix,
    title_case,
    valid_zip,
)

__all__ = [
    "calendar_date",
    "cast_to_string",
    "date_key",
    "default_if_null",
    "fold_type",
    "format_local_phone",
    "format_phone",
    "full_address",
    "iso_instant",
    "lower_case",
    "money",
    "normalize_zip",
    "rate_pct",
    "ssn_suffix",
    "title_case",
    "valid_zip",
]
