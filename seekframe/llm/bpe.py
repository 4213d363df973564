"""Byte-pair encoding with a given vocabulary, and decoding.

A word's adjacent pairs are the leaves of a segment tree that holds each
pair's merge rank and place; the root is the leftmost pair of lowest rank.  A
merge changes three leaves, each repaired in logarithmic time, until the root
holds no mergeable pair.  Trees of many words are rows of one array, so a
merge step runs for all of them at once.

Texts are cut at spaces, and each distinct piece is encoded once for many texts.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, types as T

from seekframe.llm.pieces import PieceEncoder, slices
from seekframe.llm.tables import bound_batches, lean

NONE = np.iinfo(np.int64).max


def byte_letters() -> list[str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in plain else next(others)) for b in range(256)]


class PairEncoder(PieceEncoder):
    """Encoder for a tokenizer file that holds a byte-level BPE model with an
    end-of-word suffix, lower-cased and composed text, a split pattern that
    drops white space, and special tokens.

    Ids equal those of the ``tokenizers`` library without added special
    tokens; special tokens written in a text get their own ids, as there.
    Letters are those of Python's Unicode tables, which may know newer ones.
    """

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model = spec["model"]
        kinds = [x["type"] for x in spec["normalizer"]["normalizers"]], [x["type"] for x in spec["pre_tokenizer"]["pretokenizers"]]
        if model["type"] != "BPE" or not model["end_of_word_suffix"] or kinds != (["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]):
            raise ValueError("the tokenizer file is of another kind")
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"]
        special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocabulary | special).items()}
        self.special = special
        self.special_ids = {t: np.int32(i).tobytes() for t, i in special.items()}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")") if special else None
        self.word = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        letters = byte_letters()
        self.inner = np.array([vocabulary[x] for x in letters])
        self.last = np.array([vocabulary[x + suffix] for x in letters])
        merges = [x.split(" ") if isinstance(x, str) else x for x in model["merges"]]
        self.base = max(self.tokens) + 1
        keys = np.array([vocabulary[a] * self.base + vocabulary[b] for a, b in merges])
        order = np.argsort(keys, kind="stable")
        self.pairs, self.rank, self.merged = keys[order], order, np.array([vocabulary[a + b] for a, b in merges])

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, NONE for pairs that never merge."""
        keys = left * self.base + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where((self.pairs[at] == keys) & (left >= 0) & (right >= 0), self.rank[at], NONE)

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Token ids (32-bit integers) of words given as their UTF-8 bytes (none is empty)."""
        out = [b""] * len(words)
        sizes = np.array([len(w) for w in words])
        leaves = 1 << np.ceil(np.log2(np.maximum(sizes, 2))).astype(int)
        for n in np.unique(leaves).tolist():
            of_size = np.flatnonzero(leaves == n)
            for first in range(0, len(of_size), max(1, (1 << 20) // n)):
                part = of_size[first : first + max(1, (1 << 20) // n)]
                for i, ids in zip(part.tolist(), self._merge([words[i] for i in part.tolist()], sizes[part], n)):
                    out[i] = ids
        return out

    def _merge(self, words: list[bytes], sizes: np.ndarray, n: int) -> Iterator[bytes]:
        data = np.frombuffer(b"".join(w.ljust(n, b"\0") for w in words), np.uint8).reshape(-1, n)
        place, row = np.arange(n), np.arange(len(words))
        symbol = np.where(place < sizes[:, None], self.inner[data], -1)
        symbol[row, sizes - 1] = self.last[data[row, sizes - 1]]
        following = np.broadcast_to(place + 1, symbol.shape).copy()
        before = np.broadcast_to(place - 1, symbol.shape).copy()
        tree = np.full((len(words), 2 * n), NONE)
        rank = self.ranks(symbol[:, :-1], symbol[:, 1:])
        tree[:, n : 2 * n - 1] = np.where(rank == NONE, NONE, rank * n + place[:-1])
        level = n
        while level > 1:
            tree[:, level // 2 : level] = np.minimum(tree[:, level : 2 * level : 2], tree[:, level + 1 : 2 * level : 2])
            level //= 2

        def put(rows: np.ndarray, leaf: np.ndarray, value: np.ndarray | int) -> None:
            node = leaf + n
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        def pair(rows: np.ndarray, left: np.ndarray) -> np.ndarray:
            right = following[rows, left]
            found = self.ranks(symbol[rows, left], np.where(right < n, symbol[rows, np.minimum(right, n - 1)], -1))
            return np.where(found == NONE, NONE, found * n + left)

        while len(row := row[tree[row, 1] != NONE]):
            best = tree[row, 1]
            left = best % n
            right = following[row, left]
            symbol[row, left] = self.merged[best // n]
            symbol[row, right] = -1
            after = following[row, right]
            following[row, left] = after
            inside = after < n
            before[row[inside], after[inside]] = left[inside]
            put(row, right, NONE)
            put(row, left, pair(row, left))
            has = before[row, left] >= 0
            if has.any():
                put(row[has], before[row[has], left[has]], pair(row[has], before[row[has], left[has]]))
        kept = symbol >= 0
        ids, end = symbol[kept].astype(np.int32).tobytes(), 0
        for size in (4 * kept.sum(axis=1)).tolist():
            yield ids[end : end + size]
            end += size

    def split(self, piece: str) -> list[str]:
        """Words of a piece of text in order, and special tokens as they are."""
        if piece.isascii() and "<" not in piece:
            return self.word.findall(piece.lower())
        out: list[str] = []
        for part in self.at_special.split(piece) if self.at_special else [piece]:
            if part in self.special:
                out.append(part)
            else:  # each letter by itself: a final sigma is a sigma
                out += self.word.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return out

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        split = [self.split(p) for p in pieces]
        plain = list({w for ws in split for w in ws if w not in self.special})
        ids = dict(zip(plain, self.merge_words([w.encode() for w in plain]))) | self.special_ids
        return [ids[ws[0]] if len(ws) == 1 else b"".join([ids[w] for w in ws]) for ws in split]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each list joined by spaces; special tokens stay."""
        vocabulary = pa.array([self.tokens.get(i, "") for i in range(self.base)])
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets.cast(pa.int32()), vocabulary.take(ids.values)), " ")


_encoders: dict[str, PairEncoder] = {}


def encoder(name: str) -> PairEncoder:
    """The encoder of the tokenizer file sent to the executors as ``name``, kept for the worker's next tasks."""
    if name not in _encoders:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _encoders[name] = PairEncoder(f.read())
    return _encoders[name]


def send(docs: DataFrame, tokenizer_file: str) -> str:
    """Send the tokenizer file to the executors; the name it has there."""
    bound_batches(docs.sparkSession)
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    return tokenizer_file.rstrip("/").rpartition("/")[2]


def keyed(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(docs[key].alias("key"), docs[text].cast("string").alias("text"))


def encoded(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[tuple[pa.Array, pa.Array, pa.Array]]:
    """Keys, ids and decoded texts of rows of (key, text)."""
    own = encoder(name)
    for batch in batches:
        for part in slices(batch):
            ids = own.encode(part.column(1))
            yield part.column(0), ids, own.decode(ids)


def encode_texts(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of every whole text: ``key``, ``ids``, and ``decoded``, the
    text that the ids decode to.

    One row for each row of ``docs``, repeated rows too; a null or empty text
    has no ids and decodes to an empty text; other columns are left out.
    """
    name = send(docs, tokenizer_file)
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, decoded in encoded(batches, name):
            yield pa.RecordBatch.from_arrays([keys, ids.cast(pa.list_(pa.int32())), decoded], schema.names)

    return keyed(docs, key, text).mapInArrow(lean(encode), schema)


def token_digests(docs: DataFrame, tokenizer_file: str, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_tokens``, and SHA-256 digests of each text's ids (as
    little-endian unsigned 32-bit integers) and of the text they decode to."""
    name = send(docs, tokenizer_file)
    schema = T.StructType([
        T.StructField(key, docs.schema[key].dataType), T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()), T.StructField("decoded_sha256", T.StringType()),
    ])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, decoded in encoded(batches, name):
            held, ends = np.asarray(ids.values).astype("<u4"), np.asarray(ids.offsets)
            digests = [hashlib.sha256(held[a:b]).hexdigest() for a, b in zip(ends.tolist(), ends[1:].tolist())]
            texts = [hashlib.sha256(x.as_buffer()).hexdigest() for x in decoded]
            yield pa.RecordBatch.from_arrays([keys, pa.array(np.diff(ends).astype(np.int64)), pa.array(digests), pa.array(texts)], schema.names)

    return keyed(docs, key, text).mapInArrow(lean(digest), schema)
