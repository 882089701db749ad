"""Best-fit packing of documents into training sequences of several permitted lengths.

Documents go in from the longest to the shortest, each into the open sequence that it fills best.
When none has room, a new one is opened at the length that costs least for what it can still be
filled with. In the end each sequence shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from ledgerline.llm.texts import slices
from ledgerline.llm.token_counts import REMEMBERED, SPACE

#: Permitted sequence lengths, and the length at which attention costs as much as all else.
LENGTHS, ATTENTION_EVEN_AT = (2048, 4096, 8192, 16384), 32768
#: Pieces packed together; this bounds a task's memory and hardly changes the padding.
TOGETHER = 100_000


def cost(length: int) -> float:
    """Relative cost of training on one sequence: linear work, and attention that grows with the square."""
    return length * (1 + length / ATTENTION_EVEN_AT)


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """Pack items of the given sizes, each from 1 to the largest length.

    Returns the bin and the offset of each item, and the length of each bin.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    falling = [-sizes[i] for i in order]
    left_over = [*accumulate((-s for s in reversed(falling)), initial=0)][::-1]  # sum of the sizes from each rank on
    bins, offsets, used, opened = [0] * len(sizes), [0] * len(sizes), [], []
    with_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if a bin has room r

    def value(length: int, size: int, rank: int) -> tuple[float, int]:
        smaller = left_over[max(rank + 1, bisect_left(falling, size - length))]  # all that could fill the rest
        return cost(length) / (size + min(length - size, smaller)), length

    for rank, item in enumerate(order):
        size = sizes[item]
        if fitting := rooms >> size:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room = min(value(length, size, rank) for length in lengths if length >= size)[1]
            chosen = len(used)
            used.append(0)
            opened.append(room)
        bins[item], offsets[item] = chosen, used[chosen]
        used[chosen] += size
        if room > size:
            with_room.setdefault(room - size, []).append(chosen)
            rooms |= 1 << room - size
    return bins, offsets, [min(length for length in lengths if length >= u) for u in used]


def _words(text: str) -> list[str]:
    """The words of a text, each with any further spaces before it."""
    words = text.split(" ")
    if "" in words or SPACE in text:
        words = [w[1:] for w in re.findall(" +[^ ]*", " " + text.replace(SPACE, " "))]
    return words


def measure_documents(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``n_tokens`` of every text, as the SentencePiece model in ``model_path`` cuts it.

    For models whose pieces hold no space after another character. Each task has the library count the words
    that are new to it, and remembers them. Null texts have no tokens.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    subject = docs.select(docs[id_col], docs[text_col].alias("_text"))
    schema = StructType([subject.schema[0], StructField("n_tokens", LongType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = sentencepiece.SentencePieceProcessor(model_proto=model.value).encode
        known = {"": 1}  # a space that ends a text
        for part in slices(batches):
            cut = [_words(text) if text else [] for text in part.column(1).to_pylist()]
            if len(known) > REMEMBERED:
                known = {"": 1}
            new = list(set().union(*cut).difference(known))
            known.update(zip(new, map(len, encode(new, num_threads=1)), strict=True))
            sizes = pa.array([sum(map(known.__getitem__, words)) for words in cut], pa.int64())
            yield pa.RecordBatch.from_arrays([part.column(0), sizes], [id_col, "n_tokens"])

    return subject.mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame,
    lengths: Sequence[int] = LENGTHS,
    id_col: str = "doc_id",
    text_col: str = "text",
    marks: int = 1,
    size_col: str | None = None,
) -> DataFrame:
    """A place in a training sequence for every position of every text.

    Positions are UTF-8 bytes, for models that read bytes. For other models, ``size_col`` names a column
    with the number of tokens of each text. Each text is followed by ``marks`` end positions. A text longer
    than the largest length is cut into pieces of that length and a rest. Returns ``id_col, piece, start,
    length, sequence_id, offset, sequence_length``: ``piece`` counts from 0, ``start`` is the piece's first
    position in its text, and ``offset`` its place in the sequence.

    Null and empty texts consist of their end mark; with ``marks=0`` they take no room and aren't
    returned. Repeated rows and null ids are packed like any other; an empty table gives an empty result;
    other columns are ignored. Pieces are dealt out by hash, and each task packs its own.
    """
    longest = max(lengths)
    size = F.octet_length(docs[text_col]) if size_col is None else docs[size_col]
    total = (F.coalesce(size, F.lit(0)) + marks).cast("long")
    sized = docs.select(docs[id_col], total.alias("total")).where("total > 0")
    pieces = sized.withColumn("piece", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / longest).cast("int"))))
    start = F.col("piece").cast("long") * longest
    pieces = pieces.select(
        id_col, "piece", start.alias("start"), F.least(F.lit(longest), F.col("total") - start).cast("int").alias("length")
    )
    dealt = F.xxhash64(id_col, "piece", "length")
    spread = pieces.repartition(dealt).sortWithinPartitions(dealt, id_col, "piece")  # the same order in a retried task
    schema = StructType(
        [
            *pieces.schema.fields,
            StructField("sequence_id", LongType()),
            StructField("offset", IntegerType()),
            StructField("sequence_length", IntegerType()),
        ]
    )
    arrow = to_arrow_schema(schema)

    def packed(rows: list[pa.RecordBatch], first: int) -> tuple[pa.RecordBatch, int]:
        table = pa.Table.from_batches(rows).combine_chunks()
        bins, offsets, capacities = pack(table.column("length").to_pylist(), lengths)
        columns = [c.combine_chunks() for c in table.columns]
        columns += [pa.array([first + b for b in bins]), pa.array(offsets), pa.array([capacities[b] for b in bins])]
        cast = [c.cast(f.type) for c, f in zip(columns, arrow, strict=True)]
        return pa.RecordBatch.from_arrays(cast, schema=arrow), first + len(capacities)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_id = TaskContext.get().partitionId() << 40
        rows: list[pa.RecordBatch] = []
        for batch in batches:
            rows.append(batch)
            if sum(r.num_rows for r in rows) >= TOGETHER:
                result, next_id = packed(rows, next_id)
                rows = []
                yield result
        if rows:
            yield packed(rows, next_id)[0]

    return spread.mapInArrow(run, schema)
