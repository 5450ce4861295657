"""Best-fit packing of documents into training sequences, with conflicts between documents."""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ticksmith.llm.workers import prepare

SEPARATOR = "\n\n"
BLOCK_DOCS = 4096
BLOCK_CHARS = 16_000_000
BATCH_PACKS = 256

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def pieces(text: str | None, capacity: int) -> list[tuple[int, int, str]]:
    """A text cut into runs of at most ``capacity`` words: first word, number of words, and the text."""
    text = text or ""
    starts = [m.start() for m in _WORD.finditer(text)]
    if len(starts) <= capacity:
        return [(0, len(starts), text)]
    cuts = [0, *starts[capacity::capacity], len(text)]
    return [(i * capacity, min(capacity, len(starts) - i * capacity), text[a:b])
            for i, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]


def best_fit(items: list[tuple[int, int, int]], capacity: int, per_source: int) -> list[list[int]]:
    """Pack (size, source, cluster) items, largest first, each into the tightest bin that may take it.

    Bins are ordered by what is left in them.  Each carries a bitmap of its sources,
    with ``per_source`` bits for each, and one of its clusters.  From the first bin
    with enough room, the search goes on to the next larger ones until neither bitmap
    stands against it; else the item opens a bin.  Returns the items of each bin.
    """
    order = sorted(range(len(items)), key=lambda i: (-items[i][0], i))
    full = (1 << per_source) - 1
    left: list[tuple[int, int]] = []
    members: list[list[int]] = []
    sources: list[int] = []
    clusters: list[int] = []
    for i in order:
        size, source, cluster = items[i]
        at, shift = bisect_left(left, (size, -1)), source * per_source
        while at < len(left):
            b = left[at][1]
            if sources[b] >> shift & full != full and not clusters[b] >> cluster & 1:
                break
            at += 1
        if at < len(left):
            rest, b = left.pop(at)
        else:
            rest, b = capacity, len(members)
            members.append([])
            sources.append(0)
            clusters.append(0)
        members[b].append(i)
        used = sources[b] >> shift & full
        sources[b] |= (used + 1) << shift
        clusters[b] |= 1 << cluster
        insort(left, (rest - size, b))
    return members


def pack(docs: DataFrame, capacity: int = 2048, per_source: int = 2, key: str = "doc_id", text: str = "text",
         source: str = "source", cluster: str | None = None) -> DataFrame:
    """Sequences of at most ``capacity`` words: ``pack_id``, ``n_words``, ``doc_ids``, ``pieces`` and ``text``.

    Two documents of one duplicate cluster never share a sequence, nor do more than
    ``per_source`` of one source (nulls form a source).  The cluster is the column
    ``cluster``, or else the text itself.  Longer texts are cut into several pieces,
    and no word is lost; a text without words takes a place of size 0.  Documents are packed where they
    lie, some thousands at a time, so no text moves and memory is bounded.
    """
    prepare(docs.sparkSession)
    kind = docs.schema[key].dataType
    group = F.xxhash64(F.col(cluster) if cluster else F.coalesce(F.col(text), F.lit("")))
    schema = T.StructType([
        T.StructField("pack_id", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("doc_ids", T.ArrayType(kind)),
        T.StructField("pieces", T.ArrayType(T.StructType([
            T.StructField("doc_id", kind), T.StructField("first_word", T.LongType()),
            T.StructField("n_words", T.LongType())]))),
        T.StructField("text", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        shape, made = to_arrow_schema(schema), TaskContext.get().partitionId() << 33
        for block in _blocks(batches):
            codes: dict = {}
            groups: dict = {}
            parts = [(k, first, n, t, codes.setdefault(s, len(codes)), groups.setdefault(g, len(groups)))
                     for k, t, s, g in block for first, n, t in pieces(t, capacity)]
            block.clear()
            bins = best_fit([(p[2], p[4], p[5]) for p in parts], capacity, per_source)
            rows = []
            for b in bins:
                # A text is let go as soon as its sequence is written, so a block is in memory about once.
                own = [parts[i] for i in b]
                for i in b:
                    parts[i] = None
                rows.append({"pack_id": made, "n_words": sum(p[2] for p in own), "doc_ids": [p[0] for p in own],
                             "pieces": [{"doc_id": p[0], "first_word": p[1], "n_words": p[2]} for p in own],
                             "text": SEPARATOR.join(p[3] for p in own)})
                made += 1
                if len(rows) == BATCH_PACKS:
                    yield pa.RecordBatch.from_pylist(rows, schema=shape)
                    rows = []
            yield pa.RecordBatch.from_pylist(rows, schema=shape)

    return docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(source).cast("string").alias("s"),
                       group.alias("g")).mapInArrow(run, schema)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    block, chars = [], 0
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            block.append(row)
            chars += len(row[1] or "")
            if len(block) >= BLOCK_DOCS or chars >= BLOCK_CHARS:
                yield block
                block, chars = [], 0
    if block:
        yield block
