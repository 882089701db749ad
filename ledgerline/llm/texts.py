"""Helpers that run a Python function over the texts of a DataFrame, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows turned into Python objects at once, which bounds a task's memory when texts are long.
ROWS_AT_ONCE = 256


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` (a file or a folder of part files) in ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches cut into pieces of at most ``ROWS_AT_ONCE`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def as_bytes(column: pa.Array) -> list[bytes | None]:
    """A string column as UTF-8 byte strings."""
    return column.cast(pa.binary()).to_pylist()


def per_text(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    measure: Callable[[], Callable[[str | bytes | None], tuple]],
    fields: StructType,
    raw: bool = False,
) -> DataFrame:
    """One row per row of ``df``: the ``keys`` columns, then ``fields`` measured on the text.

    ``measure()`` is called once per task and returns the function of one text (as ``bytes`` when
    ``raw``) whose tuple fills ``fields``. Other columns of ``df`` are never read.
    """
    subject = df.select(*[df[k] for k in keys], df[text_col].alias("_text"))
    schema = StructType([*subject.schema.fields[:-1], *fields.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_text = measure()
        for part in slices(batches):
            texts = as_bytes(part.column(len(keys))) if raw else part.column(len(keys)).to_pylist()
            measured = list(zip(*map(of_text, texts), strict=True))
            columns = [part.column(i).cast(arrow.field(i).type) for i in range(len(keys))]
            columns += [pa.array(v, arrow.field(len(keys) + i).type) for i, v in enumerate(measured)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)

    return subject.mapInArrow(run, schema)


def rows_where(
    df: DataFrame, text_col: str, judge: Callable[[], Callable[[str | bytes | None], bool]], raw: bool = False
) -> DataFrame:
    """The rows of ``df``, with all their columns, whose text passes a judge.

    ``judge()`` is called once per task and returns the function of one text.
    """
    at = df.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passes = judge()
        for part in slices(batches):
            texts = as_bytes(part.column(at)) if raw else part.column(at).to_pylist()
            yield part.filter(pa.array([passes(t) for t in texts], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def with_text(df: DataFrame, text_col: str, rewrite: Callable[[], Callable[[str | None], str | None]]) -> DataFrame:
    """``df`` with its text column rewritten by the function that ``rewrite()`` returns once per task."""
    at = df.columns.index(text_col)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        new_text = rewrite()
        for part in slices(batches):
            texts = pa.array([new_text(t) for t in part.column(at).to_pylist()], part.column(at).type)
            yield part.set_column(at, part.schema.field(at), texts)

    return df.mapInArrow(run, df.schema)
