"""Exact order statistics of integer columns by distributed histogram refinement.

Each pass buckets every column's values inside the interval still known to hold a wanted rank
into at most ``buckets`` equal-width buckets and counts them with one partial-then-final
aggregation, so a task ships at most ``buckets`` counts per interval and nothing scales with the
rows. The driver reads those counts, keeps the bucket holding the rank, and narrows the
interval; when a bucket is one unit wide its value is the answer. A 64-bit range needs at most
five passes at 16384 buckets, and a range below 2.7e8 (cents of amounts, SSNs) two.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interpolation_ranks(n: int, probability: float) -> tuple[int, int, float]:
    """1-based ranks bracketing the linear-interpolation quantile, and the weight of the upper."""
    h = (n - 1) * probability
    lo = math.floor(h)
    return lo + 1, math.ceil(h) + 1, h - lo


def _bucket(name: str, low: int, high: int, width: int) -> Column:
    """The bucket of a value between ``low`` and ``high``, in integers throughout."""
    value = f"`{name}`" if high - low < 1 << 62 else f"cast(`{name}` as decimal(20,0))"  # no overflow
    return F.expr(f"({value} - ({low})) div {width}")


def order_statistics(
    df: DataFrame,
    columns: Mapping[str, Column],
    ranks: Mapping[str, Sequence[int]],
    bounds: Mapping[str, tuple[int, int]],
    buckets: int = 16384,
    max_passes: int = 16,
) -> dict[tuple[str, int], int]:
    """Values of the given 1-based ``ranks`` among the non-null integer values of each column.

    ``bounds`` gives each column's minimum and maximum.
    """
    values = df.select(*[columns[name].cast("long").alias(name) for name in columns])
    # Interval state per search: column, low, high, values below low, wanted rank.
    searches = {(name, r): [bounds[name][0], bounds[name][1], 0] for name in columns for r in set(ranks.get(name, ()))}
    found: dict[tuple[str, int], int] = {}
    for _ in range(max_passes):
        open_searches = {k: v for k, v in searches.items() if k not in found}
        if not open_searches:
            return found
        intervals = sorted({(name, lo, hi) for (name, _), (lo, hi, _) in open_searches.items()})
        widths = {iv: max(1, -(-(iv[2] - iv[1] + 1) // buckets)) for iv in intervals}
        # The intervals of a column never overlap, so a value needs one cell at most.
        cells: dict[str, list[Column]] = {}
        for i, (name, lo, hi) in enumerate(intervals):
            bucket = _bucket(name, lo, hi, widths[(name, lo, hi)]).cast("long")
            cell = F.struct(F.lit(i).alias("iv"), bucket.alias("bucket"))
            cells.setdefault(name, []).append(F.when(F.col(name).between(lo, hi), cell))
        counts = (
            values.select(F.explode(F.array(*[F.coalesce(*c) for c in cells.values()])).alias("cell"))
            .filter(F.col("cell").isNotNull())
            .select("cell.iv", "cell.bucket")
            .groupBy("iv", "bucket")
            .agg(F.count(F.lit(1)).alias("n"))
            .collect()
        )
        hist: dict[int, list[tuple[int, int]]] = {}
        for row in counts:
            hist.setdefault(row["iv"], []).append((row["bucket"], row["n"]))
        for key, state in open_searches.items():
            name, rank = key
            lo, hi, below = state
            iv = intervals.index((name, lo, hi))
            w = widths[(name, lo, hi)]
            seen = below
            for b, n in sorted(hist.get(iv, [])):
                if seen + n >= rank:
                    new_lo = lo + b * w
                    new_hi = min(hi, new_lo + w - 1)
                    if new_lo == new_hi:
                        found[key] = new_lo
                    searches[key] = [new_lo, new_hi, seen]
                    break
                seen += n
            else:
                raise ValueError(f"rank {rank} of {name} is out of range")
    if len(found) < len(searches):
        raise RuntimeError("order statistics did not converge")
    return found
