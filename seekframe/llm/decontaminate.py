"""Find and remove benchmark passages in training documents.

The benchmark's word windows go to every task as a hash set; each task hashes
the word windows of its documents, looks them up, and compares the words of
every hit before it counts.  Documents are never shuffled.

A word is a maximal run of ASCII letters and digits and of non-ASCII
characters; A-Z is lower-cased.  A benchmark item of at least ``width`` words
has one window for each run of ``width`` words; a shorter one is a single
window; an item without words has none.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from seekframe.llm import bytehash
from seekframe.llm.tables import saved, unused_name

#: ASCII bytes other than letters and digits separate words.
SEPARATOR = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64())])
FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN))])
FOUND_DDL = "struct<n_words: bigint, n_hit: bigint, items: array<string>, spans: array<struct<start: bigint, end: bigint>>>"


class WindowSet:
    """Benchmark windows by their words, with a bitmap of their hashes in front."""

    BITS = 22

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.items: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, list[np.ndarray]] = defaultdict(list)
        for item, text in items:
            for block in bytehash.text_blocks(pa.array([text], pa.string())):
                found = bytehash.words(block, SEPARATOR)
                if len(found.start):
                    n = min(width, len(found.start))
                    folded = bytehash.LOWER[block.data].tobytes()
                    parts = [folded[a:b] for a, b in zip(found.start.tolist(), found.end.tolist())]
                    for i in range(len(parts) - n + 1):
                        self.items[b" ".join(parts[i : i + n])] |= {item} - {None}
                    hashes[n].append(bytehash.windows(found.hash, n))
        self.bitmaps = {}
        for n, found in hashes.items():
            self.bitmaps[n] = np.zeros(1 << self.BITS, bool)
            self.bitmaps[n][np.concatenate(found) >> np.uint64(64 - self.BITS)] = True

    def scan(self, column: pa.Array, before: list[dict | None]) -> list[dict]:
        """What each text of ``column`` holds, added to what earlier parts of
        the benchmark found in it (``before``)."""
        out = []
        for block in bytehash.text_blocks(column):
            found = bytehash.words(block, SEPARATOR)
            folded = bytehash.LOWER[block.data].tobytes()
            hits: dict[int, list[tuple[int, int, set[str]]]] = defaultdict(list)
            for n, bitmap in self.bitmaps.items():
                maybe = np.flatnonzero(bitmap[bytehash.windows(found.hash, n) >> np.uint64(64 - self.BITS)])
                text = np.searchsorted(found.of_text, maybe, "right") - 1
                within = maybe + n <= found.of_text[text + 1]
                for at, i in zip(maybe[within].tolist(), text[within].tolist()):
                    key = b" ".join(folded[a:b] for a, b in zip(found.start[at : at + n].tolist(), found.end[at : at + n].tolist()))
                    if key in self.items:
                        hits[i].append((at, at + n, self.items[key]))
            for i in range(len(block.offsets) - 1):
                first, last = int(found.of_text[i]), int(found.of_text[i + 1])
                old = before[block.first + i] if before else None
                out.append(self._merge(found, block, i, first, last, hits.get(i, []), old))
        return out

    @staticmethod
    def _merge(found, block, i, first, last, hits, old) -> dict:
        if not hits:
            return old or {"n_words": last - first, "n_hit": 0, "items": [], "spans": []}
        hit = np.zeros(last - first + 1, bool)
        items = set(old["items"]) if old else set()
        for a, b, names in hits:
            hit[a - first : b - first] = True
            items |= names
        starts = found.start[first:last] - block.offsets[i]
        for span in old["spans"] if old else ():
            hit[np.searchsorted(starts, span["start"]) : np.searchsorted(starts, span["end"])] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[False], hit])))
        ends = found.end[first:last] - block.offsets[i]
        spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in zip(edges[::2].tolist(), edges[1::2].tolist())]
        return {"n_words": last - first, "n_hit": int(hit.sum()), "items": sorted(items), "spans": spans}


def find_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, *, text: str = "text", item: str = "item_id", item_text: str = "text",
    into: str = "found", width: int = 13, block_bytes: int = 32 << 20,
) -> DataFrame:
    """``docs`` with a struct column ``into`` added: ``n_words``; ``n_hit``, the
    words inside any benchmark window; ``items``, the sorted distinct ids of the
    items with such a window; ``spans``, byte ranges of ``text`` from the first
    to the last word of each maximal run of hit words.

    Rows and their other columns stay as they are.  A null or empty text has no
    words and no hits, and an empty benchmark finds nothing.  Repeated items
    count once; an item without an id marks words but is not listed.  ``into``
    must not name a column of ``docs``.

    The benchmark is sent to the tasks in parts of about ``block_bytes`` of
    text: one for usual benchmarks; a larger one takes one pass for each part.
    """
    spark = docs.sparkSession
    if into != unused_name(docs, into):
        raise ValueError(f"the documents already have a column {into}")
    picked = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    total = picked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / block_bytes))
    out = docs
    for part in range(parts):
        rows = picked.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part) if parts > 1 else picked
        known = spark.sparkContext.broadcast(WindowSet([(r["item"], r["text"]) for r in rows.collect()], width))

        def scan(batches: Iterator[pa.RecordBatch], known=known, again=part > 0) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before = batch.column(batch.num_columns - 1).to_pylist() if again else []
                found = pa.array(known.value.scan(batch.column(batch.schema.get_field_index(text)), before), FOUND)
                kept = batch.columns[:-1] if again else batch.columns
                names = batch.schema.names[: len(kept)]
                yield pa.RecordBatch.from_arrays([*kept, found], [*names, into])

        schema = docs.select("*", F.lit(None).cast(FOUND_DDL).alias(into)).schema
        out = out.mapInArrow(scan, schema)
        if part + 1 < parts:
            out = saved(out, "benchmark_text")
    return out


def contaminated(found: str = "found", percent: int = 5) -> Column:
    """Whether hit words are at least this percentage of a document's words."""
    return (F.col(f"{found}.n_hit") > 0) & (100 * F.col(f"{found}.n_hit") >= percent * F.col(f"{found}.n_words"))


def without_benchmark_documents(docs: DataFrame, benchmark: DataFrame, percent: int = 5, **columns) -> DataFrame:
    """Rows of ``docs`` that are not contaminated, unchanged."""
    into = unused_name(docs, "found")
    return find_benchmark_text(docs, benchmark, into=into, **columns).where(~contaminated(into, percent)).drop(into)


def without_benchmark_spans(docs: DataFrame, benchmark: DataFrame, text: str = "text", **columns) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; the rest of a text stays byte for byte."""
    into, binary = unused_name(docs, "found"), F.col(text).cast("binary")
    kept = F.aggregate(
        f"{into}.spans",
        F.struct(F.lit("").cast("binary").alias("kept"), F.lit(0).cast("bigint").alias("at")),
        lambda done, span: F.struct(
            F.concat(done["kept"], F.substring(binary, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))).alias("kept"),
            span["end"].alias("at"),
        ),
        lambda done: F.concat(done["kept"], F.substring(binary, (done["at"] + 1).cast("int"), F.octet_length(text))).cast("string"),
    )
    found = find_benchmark_text(docs, benchmark, text=text, into=into, **columns)
    return found.withColumn(text, F.when(F.size(f"{into}.spans") > 0, kept).otherwise(F.col(text))).drop(into)
