"""Describe numeric columns: count, mean, deviation, extremes and exact quartiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from ledgerline.operators.quantiles import interpolation_ranks, order_statistics
from ledgerline.session import checkpoint_root

# Numeric columns described, with the factor turning each into exact integer units.
NUMERIC_COLUMNS = (
    ("transaction_id", 1),
    ("cust_ssn", 1),
    ("branch_code", 1),
    ("transaction_value", 100),
    ("year", 1),
    ("month", 1),
    ("day", 1),
)
QUARTILES = (0.25, 0.5, 0.75)

SUMMARY_SCHEMA = StructType(
    [StructField("column_name", StringType())]
    + [StructField("count", LongType())]
    + [StructField(n, DoubleType()) for n in ("mean", "stddev", "min", "q1", "median", "q3", "max")]
)


def describe_numeric(
    df: DataFrame, columns: Sequence[str] | None = None, scales: Mapping[str, int] | None = None
) -> DataFrame:
    """One row per numeric column with exact, linearly interpolated quartiles.

    ``columns`` defaults to every integer and decimal column of ``df``. A decimal column is
    handled in units of its scale (cents for money), so every value is an exact integer;
    ``scales`` overrides the factor per column. Floating-point columns have no exact integer
    form and are rejected.

    The input is checkpointed once; moments come from one aggregation and the quartiles from a
    few histogram passes over that checkpoint. Only per-column scalars reach the driver.
    """
    checkpoint_root(df.sparkSession)
    types = {f.name: f.dataType for f in df.schema.fields}
    exact_types = (IntegralType, DecimalType)
    names = list(columns) if columns is not None else [n for n, t in types.items() if isinstance(t, exact_types)]
    factors = {}
    for name in names:
        dtype = types[name]
        if scales and name in scales:
            factors[name] = scales[name]
        elif isinstance(dtype, DecimalType):
            factors[name] = 10**dtype.scale
        elif isinstance(dtype, IntegralType):
            factors[name] = 1
        else:
            raise TypeError(f"exact quartiles need integer or decimal values: {name} is {dtype.simpleString()}")
    units = {name: (F.col(name) * F.lit(factor)).cast("long") for name, factor in factors.items()}
    data = df.select(*[units[name].alias(name) for name in names]).checkpoint(eager=True)
    aggs = []
    for name in names:
        c = F.col(name)
        aggs += [
            F.count(c).alias(f"{name}__n"),
            F.min(c).alias(f"{name}__min"),
            F.max(c).alias(f"{name}__max"),
            F.avg(c.cast("double")).alias(f"{name}__mean"),
            F.stddev_samp(c.cast("double")).alias(f"{name}__sd"),
        ]
    moments = data.agg(*aggs).first().asDict()
    ranks, bounds = {}, {}
    for name in names:
        n = moments[f"{name}__n"]
        if n:
            ranks[name] = sorted({r for q in QUARTILES for r in interpolation_ranks(n, q)[:2]})
            bounds[name] = (moments[f"{name}__min"], moments[f"{name}__max"])
    stats = order_statistics(data, {name: F.col(name) for name in ranks}, ranks, bounds)
    rows = []
    for name in names:
        scale = factors[name]
        n = moments[f"{name}__n"]
        if not n:
            rows.append((name, 0, None, None, None, None, None, None, None))
            continue
        qs = []
        for q in QUARTILES:
            lo, hi, frac = interpolation_ranks(n, q)
            a, b = stats[(name, lo)], stats[(name, hi)]
            qs.append((a + frac * (b - a)) / scale)
        sd = moments[f"{name}__sd"]
        rows.append(
            (
                name,
                int(n),
                moments[f"{name}__mean"] / scale,
                None if n < 2 or sd is None else sd / scale,
                moments[f"{name}__min"] / scale,
                *qs,
                moments[f"{name}__max"] / scale,
            )
        )
    return df.sparkSession.createDataFrame(rows, SUMMARY_SCHEMA)


def transaction_value_summary(transactions: DataFrame) -> DataFrame:
    """The numeric transaction columns described, money in cents for exact quartiles."""
    return describe_numeric(transactions, [name for name, _ in NUMERIC_COLUMNS], dict(NUMERIC_COLUMNS))
