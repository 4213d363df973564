"""Removal of repeated byte strings across documents by a distributed suffix sort.

A byte goes if it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller key, or further left in the same one.

Sorting every suffix would move each text many times.  Each string of
``length`` bytes is therefore filed under one of its own suffixes, the one
that starts with the string's smallest hashed gram; equal strings choose the
same place, and neighbouring strings mostly share it.  Then

1. tasks count these grams, and only suffixes whose gram occurs twice go on;
2. each task sorts its suffixes and sends them as front-coded runs: the length
   of the prefix shared with the suffix before, and the rest.  Of equal
   suffixes in a task only the earliest is sent, so frequent passages take one
   entry a task, whatever their number;
3. a loser tree merges the runs of a bucket.  It carries each run's common
   prefix with the last suffix put out and compares only what lies beyond it;
4. strings are equal where neighbours in that order have a common prefix that
   reaches the string's end and also share the bytes before the suffix, which a
   second sort of those bytes shows.  The earliest of each such run stays.

Entries of a gram that very many documents hold are cut into their strings,
which are filed by themselves, so that no bucket grows with such a passage.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from seekframe.llm import bytehash
from seekframe.llm.tables import lean, unused_name

PLACE_BITS = 24
FILTER_BITS = 27
GRAM_BUCKETS = 1024
#: Grams are filed string by string if they occur so often and also in one of HOT_SHARE documents.
HOT_TIMES, HOT_SHARE = 20_000, 10_000
#: A batch reports how often it holds a gram from this number on.
TOLD_TIMES = 4


class Chosen(NamedTuple):
    """Runs of string starts that choose the same suffix: it begins at ``at``
    with a gram of hash ``gram``, for strings starting ``first`` to ``last``."""

    at: np.ndarray
    gram: np.ndarray
    first: np.ndarray
    last: np.ndarray


def gram_size(length: int) -> int:
    return max(1, length // 3)


def chosen_suffixes(block: bytehash.Texts, length: int) -> Iterator[Chosen]:
    gram = gram_size(length)
    width, step = length - gram + 1, (1 << PLACE_BITS) - length
    for begin in range(0, max(0, len(block.data) - length + 1), step):
        data = block.data[begin : begin + step + length - 1]
        sums, place = bytehash.prefix_sums(bytehash.BYTE_VALUES[data]), np.arange(len(data) - gram + 1)
        least = bytehash.range_hash(sums, place, place + gram) >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | place.astype(np.uint64)
        covered = 1
        while covered < width:  # leftmost least gram of every string
            more = min(covered, width - covered)
            least = np.minimum(least[:-more], least[more:])
            covered += more
        inside = np.zeros(len(least) + 1, np.int32)
        starts, ends = block.offsets[:-1] - begin, block.offsets[1:] - begin - length + 1
        fits = (ends > starts) & (ends > 0) & (starts < len(least))
        np.add.at(inside, np.maximum(starts[fits], 0), 1)
        np.add.at(inside, np.minimum(ends[fits], len(least)), -1)
        start = np.flatnonzero(np.cumsum(inside[:-1]))
        least = least[start]
        new = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (np.diff(start) != 1)])) if len(start) else start
        end = np.concatenate([new[1:], [len(start)]]).astype(np.int64)[: len(new)] - 1
        yield Chosen((least[new] & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64) + begin, least[new] >> np.uint64(PLACE_BITS), start[new] + begin, start[end] + begin)


def shared_prefix(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix, of which ``known`` bytes need no look."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[known:n]) ^ int.from_bytes(b[known:n])
    return n - (apart.bit_length() + 7) // 8


class Entry(NamedTuple):
    """Strings of a text: the first starts at ``start``, where ``before`` lies; ``suffix`` follows."""

    doc: object
    copy: int
    start: int
    before: bytes
    suffix: bytes


class Run:
    """A front-coded run of sorted suffixes, decoded one at a time."""

    def __init__(self, row: dict):
        self.items = zip(row["shared"], row["rest"], row["before"], row["doc"], row["copy"], row["start"])
        self.suffix, self.shared, self.entry = b"", 0, None
        self.advance()

    def advance(self) -> None:
        """Go to the next suffix; ``shared`` is its common prefix with the last."""
        item = next(self.items, None)
        if item is None:
            self.suffix = None
        else:
            self.shared = item[0]
            self.suffix = self.suffix[: item[0]] + item[1]
            self.entry = Entry(*item[3:], item[2], self.suffix)


def merged(runs: list[Run]) -> Iterator[tuple[int, Entry]]:
    """Entries of all runs in order of their suffixes, each with its common
    prefix with the one before."""
    size = 1 << max(0, len(runs) - 1).bit_length()
    runs = runs + [None] * (size - len(runs))

    def play(a: Run | None, b: Run | None) -> tuple[Run | None, Run | None]:
        """Winner and loser; the loser's ``shared`` becomes its common prefix with the winner."""
        if b is None or b.suffix is None:
            return a, b
        if a is None or a.suffix is None:
            return b, a
        if a.shared != b.shared:  # who shares more with the last suffix comes first
            return (a, b) if a.shared > b.shared else (b, a)
        common = shared_prefix(a.suffix, b.suffix, a.shared)
        if a.suffix[common:] > b.suffix[common:]:
            a, b = b, a
        b.shared = common
        return a, b

    losers: list[Run | None] = [None] * size
    level = runs
    while len(level) > 1:
        games = [play(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[len(games) : 2 * len(games)] = [g[1] for g in games]
        level = [g[0] for g in games]
    winner, leaf = level[0], {id(r): i for i, r in enumerate(runs) if r}
    while winner is not None and winner.suffix is not None:
        yield winner.shared, winner.entry
        node = (leaf[id(winner)] + size) >> 1
        winner.advance()
        while node:
            winner, losers[node] = play(winner, losers[node])
            node >>= 1


def runs_of(shared: np.ndarray, least: int) -> np.ndarray:
    """Number of each entry's run of neighbours that share a prefix of ``least`` bytes."""
    return np.cumsum(shared < least)


def repeated_strings(ordered: list[tuple[int, Entry]], length: int) -> list[tuple]:
    """(doc, copy, start, end) of every run of strings that an earlier entry
    holds too.  Entries come in order of their suffixes, each with its common
    prefix with the one before."""
    shared = np.array([n for n, _ in ordered], np.int64)
    near = shared >= gram_size(length)
    near |= np.append(near[1:], False)  # alone with its gram, an entry repeats nothing
    if not near.any():
        return []
    entries = [ordered[i][1] for i in np.flatnonzero(near).tolist()]
    shared = shared[near]
    before, suffix = (np.array([len(e[i]) for e in entries]) for i in (3, 4))
    backwards = [e.before[::-1] for e in entries]
    by_before = sorted(range(len(entries)), key=backwards.__getitem__)
    same = np.array([0, *(shared_prefix(backwards[i], backwards[j], 0) for i, j in zip(by_before, by_before[1:]))])
    places = [(e.doc, e.copy, e.start + len(e.before)) for e in entries]
    number = {place: i for i, place in enumerate(sorted(set(places)))}
    place = np.array([number[x] for x in places])
    gone = np.zeros((len(entries), int(before.max()) + 2), bool)
    left = np.empty(len(entries), np.int64)
    for back in range(int(before.max()) + 1):  # strings that start so many bytes before the suffix
        right = runs_of(shared, length - back)
        at = np.flatnonzero((before >= back) & (suffix >= length - back) & (np.bincount(right)[right] > 1))
        if len(at):
            left[by_before] = runs_of(same, back)
            order = at[np.lexsort((place[at], left[at], right[at]))]
            new = np.concatenate([[True], (right[order[1:]] != right[order[:-1]]) | (left[order[1:]] != left[order[:-1]])])
            first = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            gone[order, back] = place[order] != place[order[first]]
    edges = np.diff(gone.astype(np.int8), axis=1, prepend=0)
    (row, nearest), (_, beyond) = np.nonzero(edges == 1), np.nonzero(edges == -1)
    found = []
    for i, a, b in zip(row.tolist(), nearest.tolist(), beyond.tolist()):
        doc, copy, middle = places[i]
        found.append((doc, copy, middle - b + 1, middle - a + length))
    return found


def repeated_grams(texts: DataFrame, length: int) -> tuple[np.ndarray, int, np.ndarray]:
    """A bitmap of the grams chosen more than once in all documents, how often
    they are, and the sorted grams that very many documents hold."""
    often = max(HOT_TIMES, texts.count() // HOT_SHARE)
    low = np.uint64(0x3FFFFFFF)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = np.concatenate([np.zeros(0, np.uint64), *(c.gram for b in bytehash.text_blocks(batch.column(1)) for c in chosen_suffixes(b, length))])
            grams, times = np.unique(grams, return_counts=True)
            told = times >= TOLD_TIMES
            columns = []
            # a gram met twice here is sent twice
            for sent in (np.repeat(grams, np.minimum(times, 2)), grams[told]):
                edges = np.searchsorted(sent >> np.uint64(64 - PLACE_BITS - 10), np.arange(GRAM_BUCKETS + 1))
                columns.append((edges, (sent & low).astype(np.uint32)))
            columns.append((columns[1][0], times[told].astype(np.uint32)))
            rows = np.flatnonzero(np.diff(columns[0][0]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows), *(pa.array([x[edges[i] : edges[i + 1]].tobytes() for i in rows], pa.binary()) for edges, x in columns)], ["bucket", "grams", "told", "times"])

    def repeated(table: pa.Table) -> pa.Table:
        held, told, counts = (np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column(c)]) for c in ("grams", "told", "times"))
        grams, times = np.unique(held, return_counts=True)
        all_times = np.bincount(np.searchsorted(grams, told), counts, len(grams))
        grams, times, all_times = (x[times > 1] for x in (grams, times, all_times))
        grams = grams.astype(np.uint64) | np.uint64(table.column("bucket")[0].as_py() << 30)
        return pa.table({"slot": filter_slot(grams), "times": times, "hot": pa.array(grams.view(np.int64), mask=all_times < often)})

    found = texts.mapInArrow(lean(send), "bucket bigint, grams binary, told binary, times binary").groupBy("bucket").applyInArrow(repeated, "slot bigint, times bigint, hot bigint")
    parts = found.groupBy(F.shiftright("slot", 15).alias("part")).agg(
        F.bitmap_construct_agg(F.col("slot").bitwiseAND(F.lit((1 << 15) - 1))).alias("bits"), F.sum("times").alias("times"), F.collect_list("hot").alias("hot"))
    bitmap, times, hot = np.zeros((1 << FILTER_BITS - 15, 1 << 12), np.uint8), 0, []
    for row in parts.collect():  # 4,096 rows of 4 KB at most, and few grams that are held so often
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        times += row["times"]
        hot += row["hot"]
    return bitmap.reshape(-1), times, np.sort(np.array(hot, np.int64)).view(np.uint64)


def filter_slot(grams: np.ndarray) -> np.ndarray:
    return (bytehash.mix(grams) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def text_copy(text: str) -> Column:
    """Tells rows with the same key apart by their texts."""
    return F.xxhash64(F.col(text).cast("string"))


def repeated_spans(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100) -> DataFrame:
    """Byte ranges to remove: ``doc``, ``copy`` (of :func:`text_copy`), ``start``, ``end``; ranges may overlap."""
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"), text_copy(text).alias("copy"))
    context, kind = docs.sparkSession.sparkContext, texts.schema["doc"].dataType
    bitmap, times, hot = repeated_grams(texts, length)
    known, buckets = context.broadcast((bitmap, hot)), max(64, times // 20_000)
    longs, many = T.ArrayType(T.LongType()), T.ArrayType(T.BinaryType())
    row = T.StructType([
        T.StructField("bucket", T.LongType()), T.StructField("shared", longs), T.StructField("rest", many), T.StructField("before", many),
        T.StructField("doc", T.ArrayType(kind)), T.StructField("copy", longs), T.StructField("start", longs),
        T.StructField("gone_doc", T.ArrayType(kind)), T.StructField("gone_copy", longs), T.StructField("gone_start", longs), T.StructField("gone_end", longs),
    ])
    span = T.StructType([T.StructField("doc", kind), *(T.StructField(n, T.LongType()) for n in ("copy", "start", "end"))])

    def keep_earliest(earliest: dict, gone: list, string: object, place: tuple, size: int) -> None:
        old = earliest.setdefault(string, place)
        if old[:3] != place[:3]:
            if place < old:
                earliest[string], place = place, old
            gone.append((*place[:3], place[2] + size))

    def runs(earliest: dict, gone: list, types: pa.Schema) -> Iterator[pa.RecordBatch]:
        by_bucket: dict[int, list] = {}
        strings: dict[tuple[bytes, bytes], tuple] = {}
        for (before, suffix), (doc, copy, start, bucket) in earliest.items():
            if bucket >= 0:
                by_bucket.setdefault(bucket, []).append((suffix, before, doc, copy, start))
            else:
                whole = before + suffix
                for i in range(len(whole) - length + 1):
                    keep_earliest(strings, gone, whole[i : i + length], (doc, copy, start + i), length)
        for string, place in strings.items():
            by_bucket.setdefault(zlib.crc32(string) % buckets, []).append((string, b"", *place))
        joined: list[list] = []
        for doc, copy, start, end in sorted(gone):
            if joined and joined[-1][:2] == [doc, copy] and start <= joined[-1][3]:
                joined[-1][3] = max(end, joined[-1][3])
            else:
                joined.append([doc, copy, start, end])
        rows = []
        for bucket, entries in by_bucket.items():
            entries.sort()
            shared = [0, *(shared_prefix(a[0], b[0], 0) for a, b in zip(entries, entries[1:]))]
            rest = [e[0][n:] for n, e in zip(shared, entries)]
            rows.append([bucket, shared, rest, *([e[i] for e in entries] for i in range(1, 5)), *(([x[i] for x in joined] if not rows else []) for i in range(4))])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), types)], types.names)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        earliest: dict[tuple[bytes, bytes], tuple] = {}
        gone, types = [], None
        bits, frequent = known.value
        for batch in batches:
            if types is None:
                own, i64, texts_of = pa.list_(batch.schema.field(0).type), pa.list_(pa.int64()), pa.list_(pa.binary())
                types = pa.schema(zip(row.names, [pa.int64(), i64, texts_of, texts_of, own, i64, i64, own, i64, i64, i64]))
            keys, copies = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            for block in bytehash.text_blocks(batch.column(1)):
                data = block.data.tobytes()
                for found in chosen_suffixes(block, length):
                    slot = filter_slot(found.gram)
                    kept = np.flatnonzero((bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1)
                    of = np.searchsorted(block.offsets, found.first[kept], "right") - 1
                    bucket = np.where(np.isin(found.gram[kept], frequent), -1, (found.gram[kept] % np.uint64(buckets)).astype(np.int64))
                    columns = found.at[kept], found.first[kept], found.last[kept] + length, of, block.offsets[of], bucket
                    for at, first, end, i, offset, bucket in zip(*(c.tolist() for c in columns)):
                        place = keys[block.first + i], copies[block.first + i], first - offset, bucket
                        keep_earliest(earliest, gone, (data[first:at], data[at:end]), place, end - first)
                if len(earliest) > 300_000 or len(gone) > 1_000_000:
                    yield from runs(earliest, gone, types)
                    earliest, gone = {}, []
        if types:
            yield from runs(earliest, gone, types)

    def compare(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        out = [x for r in rows for x in zip(r["gone_doc"], r["gone_copy"], r["gone_start"], r["gone_end"])]
        out += repeated_strings(list(merged([Run(r) for r in rows])), length)
        columns = zip(*out) if out else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, [table.schema.field("doc").type.value_type, pa.int64(), pa.int64(), pa.int64()])], names=span.names)

    return texts.mapInArrow(lean(send), row).groupBy("bucket").applyInArrow(compare, span)


def without_repeats(docs: DataFrame, *, key: str = "doc_id", text: str = "text", length: int = 100, into: str = "kept") -> DataFrame:
    """``docs`` with a struct column ``into`` added: ``bytes``, what is left of
    the text's UTF-8 bytes; ``text``, the same as text, where a character of
    which only a part would go stays whole; ``n_bytes``, ``n_removed`` and
    ``n_spans``, the bytes before, the bytes removed and their maximal runs.

    Every row stays, with its other columns.  Rows with the same key and text
    are one document, so each keeps what the other has; with the same key and
    another text they are two.  A row without a key stays whole and is no
    earlier place of anything.  A null text is empty.  Texts shorter than
    ``length`` bytes stay whole.  An empty table stays empty.
    """
    if into != unused_name(docs, into):
        raise ValueError(f"the documents already have a column {into}")
    doc, copy, spans = (unused_name(docs, n) for n in ("doc", "copy", "spans"))
    by_doc = repeated_spans(docs, key=key, text=text, length=length).groupBy(F.col("doc").alias(doc), F.col("copy").alias(copy)).agg(F.collect_list(F.struct("start", "end")).alias(spans))
    both = docs.join(by_doc, (F.col(key) == F.col(doc)) & (text_copy(text) == F.col(copy)), "left").drop(doc, copy)
    kept = T.StructType([
        T.StructField("bytes", T.BinaryType()), T.StructField("text", T.StringType()),
        *(T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")),
    ])
    schema = T.StructType([*docs.schema.fields, T.StructField(into, kept)])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow = pa.struct([("bytes", pa.binary()), ("text", pa.string()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text)).cast(pa.binary())
            out = [cut_text(x.as_py() or b"", s.as_py() or ()) for x, s in zip(column, batch.column(batch.num_columns - 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, arrow)], schema.names)

    return both.mapInArrow(lean(cut), schema)


def cut_text(data: bytes, spans: list[dict]) -> dict:
    joined: list[list[int]] = []
    for a, b in sorted((s["start"], s["end"]) for s in spans):
        if joined and a <= joined[-1][1]:
            joined[-1][1] = max(b, joined[-1][1])
        else:
            joined.append([a, b])
    edges = [0, *(x for s in joined for x in s), len(data)]
    left = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
    whole = []
    for a, b in joined:  # a byte 10xxxxxx continues a character
        while a < b and data[a] & 0xC0 == 0x80:
            a += 1
        while a < b < len(data) and data[b] & 0xC0 == 0x80:
            b -= 1
        whole += [a, b]
    edges = [0, *whole, len(data)]
    text = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
    return {"bytes": left, "text": text, "n_bytes": len(data), "n_removed": len(data) - len(left), "n_spans": len(joined)}
