"""Encoding whole text columns word by word.

Where a tokenizer never joins text across a space, the ids of a text are the
ids of its pieces between spaces, one after the other.  Plain pieces are cut
further, into runs of letters and what lies between them.  Words are found and
hashed by numpy in the text column itself; each distinct word is encoded once,
and its ids are gathered for all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from seekframe.llm import bytehash

SEPARATOR = np.isin(np.arange(256), [10, 32])
LETTER = np.array([chr(i).isalpha() and i < 128 for i in range(256)])
#: Bytes of other scripts, special tokens and contractions: a piece with one of them is encoded whole.
ODD = np.array([i > 127 or chr(i) in "<'" for i in range(256)])


def word_ranges(texts: bytehash.Texts, cut_plain: bool, fold: bool) -> bytehash.Words:
    """Words of a block in order; with ``fold``, plain ones are hashed in lower case."""
    data = texts.data
    inside = ~SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[texts.offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | edge[1:-1]
    piece = np.cumsum(begins, dtype=np.int32)
    odd = np.zeros(int(piece[-1]) + 1 if len(piece) else 1, bool)
    odd[piece[ODD[data]]] = True
    whole = odd[piece]
    if cut_plain:
        letter = LETTER[data]
        begins[1:] |= inside[1:] & (letter[1:] != letter[:-1]) & ~whole[1:]
    ends = np.zeros(len(data) + 1, bool)
    ends[1:] = inside
    ends[:-1] &= ~inside | begins | edge[:-1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends)
    sums = bytehash.prefix_sums(bytehash.BYTE_VALUES[np.where(whole, data, bytehash.LOWER[data]) if fold else data])
    return bytehash.Words(start, end, bytehash.range_hash(sums, start, end), np.searchsorted(start, texts.offsets))


class PieceEncoder:
    """Encodes text columns; subclasses say how to encode a list of pieces."""

    #: Distinct words kept in memory; beyond that, the half used last stays.
    REMEMBERED = 1_500_000
    #: Whether plain pieces are cut further, and whether the case of their letters makes no difference.
    cut_plain, fold = True, True

    def __init__(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes; the other arrays go with them
        self.begin, self.size, self.used = (np.zeros(0, np.int32) for _ in range(3))
        self.pool, self.blocks = np.zeros(0, np.int32), 0

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece as 32-bit integers."""
        raise NotImplementedError

    def encode_list(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each piece, and all ids in order."""
        ids = self.encode_pieces(pieces)
        return np.array([len(x) for x in ids], np.int32) // 4, np.frombuffer(b"".join(ids), np.int32)

    def places(self, block: bytehash.Texts, words: bytehash.Words) -> np.ndarray:
        """Where each word is in memory, once all are there."""
        met = pa.array(words.hash).dictionary_encode()  # distinct words as first met
        of_word, hashes = np.asarray(met.indices), np.asarray(met.dictionary)
        order = np.argsort(hashes)
        hashes, first = hashes[order], np.flatnonzero(np.diff(np.maximum.accumulate(of_word), prepend=-1))[order]
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != hashes[inside]
        if new.any():
            data = block.data.tobytes()
            size, ids = self.encode_list([data[a:b].decode() for a, b in zip(words.start[first[new]].tolist(), words.end[first[new]].tolist())])
            self.learn(hashes[new], size, ids)
            at = np.searchsorted(self.known, hashes)
        self.used[at] = self.blocks
        places = np.empty_like(at)
        places[order] = at
        return places[of_word]

    def learn(self, hashes: np.ndarray, size: np.ndarray, ids: np.ndarray) -> None:
        if len(self.known) + len(hashes) > self.REMEMBERED and len(self.known):
            kept = np.sort(np.argsort(-self.used, kind="stable")[: self.REMEMBERED // 2])
            self.pool = self.gather(kept)
            self.known, self.size, self.used = (x[kept] for x in (self.known, self.size, self.used))
            self.begin = (np.cumsum(self.size) - self.size).astype(np.int32)
        begin = (len(self.pool) + np.cumsum(size) - size).astype(np.int32)
        self.pool = np.concatenate([self.pool, ids])
        self.known = np.concatenate([self.known, hashes])
        order = np.argsort(self.known, kind="stable")
        self.known = self.known[order]
        self.begin, self.size, self.used = (np.concatenate(x)[order] for x in ((self.begin, begin), (self.size, size), (self.used, np.full(len(size), self.blocks, np.int32))))

    def gather(self, places: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, one after the other."""
        size = self.size[places]
        ends = np.cumsum(size, dtype=np.int64)
        return self.pool[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.begin[places] - ends + size, size)]

    def encode(self, column: pa.Array) -> pa.Array:
        """A list of ids for each text; a null text is empty."""
        ids, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
        for block in bytehash.text_blocks(column, 1 << 20):
            self.blocks += 1
            words = word_ranges(block, self.cut_plain, self.fold)
            places = self.places(block, words)
            ends = np.concatenate([[0], np.cumsum(self.size[places], dtype=np.int64)])
            ids.append(self.gather(places))
            sizes.append(np.diff(ends[words.of_text]))
        return pa.LargeListArray.from_arrays(pa.array(np.cumsum(np.concatenate(sizes))), pa.array(np.concatenate(ids)))


def slices(batch: pa.RecordBatch, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose texts (the second column) hold about ``max_bytes``; texts stay whole."""
    ends = np.cumsum(np.asarray(pc.binary_length(batch.column(1)).fill_null(0)), dtype=np.int64)
    row = 0
    while row < batch.num_rows:
        before = ends[row - 1] if row else 0
        end = max(row + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(row, end - row)
        row = end
