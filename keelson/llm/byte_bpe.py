"""Byte-level BPE encoding and decoding with a public rank file.

A text is cut by a split pattern, and each piece is merged on its own. A segment tree over the piece's byte
positions holds the rank of every pair of neighbours; its root is the leftmost pair of the lowest rank, and
a merge updates only the leaves of the two pairs next to it, so a piece of n bytes takes O(n log n) steps
however long it is. Pieces repeat, so each task remembers those it has encoded, up to a fixed number.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from keelson.llm.words import SpanHasher, slices, span_hashes

# The split pattern that belongs to the rank files, as published with them.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
REMEMBERED_PIECES = 800_000
_NO_PAIR = 1 << 62
_POSITION_BITS = 34
_POSITION = (1 << _POSITION_BITS) - 1


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines of a rank file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The token ids of one piece: merge the leftmost pair of the lowest rank until no pair has a rank."""
    whole = ranks.get(piece)
    if whole is not None:
        return [whole]
    n, rank_of = len(piece), ranks.get
    # A leaf holds rank and position in one number, so the smallest number is the leftmost lowest rank.
    leaves = [_NO_PAIR] * (1 << (n - 1).bit_length())
    for i in range(n - 1):
        rank = rank_of(piece[i : i + 2])
        if rank is not None:
            leaves[i] = rank << _POSITION_BITS | i
    size, levels = len(leaves), [leaves]
    while len(leaves) > 1:
        leaves = list(map(min, leaves[::2], leaves[1::2]))
        levels.append(leaves)
    tree = [_NO_PAIR]
    for level in reversed(levels):
        tree += level
    # The live parts: where each ends, and where the one before it begins.
    end = list(range(1, n + 1))
    before = list(range(-1, n))
    while tree[1] != _NO_PAIR:
        left = tree[1] & _POSITION
        right = end[left]
        end[left] = stop = end[right]
        before[stop] = left
        # The merged part's pair to its right, the pair that ends in it, and the pair that is gone.
        for i in (right, left, before[left]):
            if i < 0:
                continue
            value = _NO_PAIR
            middle = end[i]
            if i != right and middle < n:
                rank = rank_of(piece[i : end[middle]])
                if rank is not None:
                    value = rank << _POSITION_BITS | i
            i += size
            if tree[i] == value:
                continue
            tree[i] = value
            while i > 1:
                other = tree[i ^ 1]
                if other < value:
                    value = other
                i >>= 1
                if tree[i] == value:
                    break
                tree[i] = value
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at : end[at]]])
        at = end[at]
    return ids


class PieceMerger:
    """``merge_piece`` for many short pieces at a time: one segment tree per row of an array."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = sorted(ranks, key=ranks.get)
        ends = np.cumsum([len(t) for t in tokens])
        sizes = np.array([len(t) for t in tokens])
        hashes = span_hashes(np.frombuffer(b"".join(tokens), np.uint8), ends - sizes, ends)
        order = np.argsort(hashes)
        self.ranks, self.hashes = ranks, hashes[order]
        self.rank = np.array([ranks[t] for t in tokens], np.int64)[order]
        self.decode = Decoder({rank: token for token, rank in ranks.items()})

    def __call__(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of every piece."""
        sizes = np.array([len(p) for p in pieces])
        starts = np.cumsum(sizes) - sizes
        raw = b"".join(pieces)
        hash_of = SpanHasher(np.frombuffer(raw, np.uint8))
        width = 1 << (int(sizes.max()) - 1).bit_length()

        def value(start: np.ndarray, stop: np.ndarray) -> np.ndarray:
            hashes = hash_of(start, stop)
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            return np.where(self.hashes[at] == hashes, self.rank[at], _NO_PAIR)

        def put(rows: np.ndarray, at: np.ndarray, new: np.ndarray) -> None:
            at = at + width
            tree[rows, at] = new
            while at[0] > 1:
                at = at >> 1
                tree[rows, at] = np.minimum(tree[rows, 2 * at], tree[rows, 2 * at + 1])

        def put_pairs(rows: np.ndarray, at: np.ndarray) -> None:
            """Set the leaf of each part to the rank of its pair with the next part, if there is one."""
            middle = end[rows, at]
            new = np.full(len(rows), _NO_PAIR)
            has = np.flatnonzero(middle < sizes[rows])
            base = starts[rows[has]]
            rank = value(base + at[has], base + end[rows[has], middle[has]])
            new[has] = np.where(rank == _NO_PAIR, _NO_PAIR, rank << _POSITION_BITS | at[has])
            put(rows, at, new)

        tree = np.full((len(pieces), 2 * width), _NO_PAIR)
        row, at = np.nonzero(np.arange(width) < sizes[:, None] - 1)
        rank = value(starts[row] + at, starts[row] + at + 2)
        tree[row, width + at] = np.where(rank == _NO_PAIR, _NO_PAIR, rank << _POSITION_BITS | at)
        half = width
        while half > 1:
            half //= 2
            tree[:, half : 2 * half] = np.minimum(tree[:, 2 * half : 4 * half : 2], tree[:, 2 * half + 1 : 4 * half : 2])
        end = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = np.tile(np.arange(-1, width), (len(pieces), 1))
        live = np.arange(width) < sizes[:, None]
        rows = np.flatnonzero(tree[:, 1] != _NO_PAIR)
        while len(rows):
            left = tree[rows, 1] & _POSITION
            right = end[rows, left]
            stop = end[rows, right]
            end[rows, left], before[rows, stop], live[rows, right] = stop, left, False
            put(rows, right, _NO_PAIR)
            put_pairs(rows, left)
            previous = before[rows, left]
            has = previous >= 0
            if has.any():
                put_pairs(rows[has], previous[has])
            rows = rows[tree[rows, 1] != _NO_PAIR]
        row, at = np.nonzero(live)
        ids = value(starts[row] + at, starts[row] + end[row, at])
        # Ranks were looked up by hash; the ids must give the pieces back.
        if ids.max() == _NO_PAIR or self.decode(ids) != raw:
            return [np.array(merge_piece(p, self.ranks), np.int32).tobytes() for p in pieces]
        cuts = 4 * np.searchsorted(row, np.arange(len(pieces) + 1))
        packed = ids.astype(np.int32).tobytes()
        return [packed[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]


class Encoder:
    """Encodes whole texts by the ranks, remembering the pieces it has met."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.find = ranks, regex.compile(pattern).findall
        self.merge, self.known = PieceMerger(ranks), {}

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed 32-bit numbers."""
        split = [self.find(text) for text in texts]
        if len(self.known) >= REMEMBERED_PIECES:
            self.known = {}
        known = self.known
        new = {p: p.encode() for p in set().union(*split).difference(known)}
        for longest in (8, 16, 32):
            short = [p for p, b in new.items() if longest // 2 < max(len(b), 5) <= longest]
            for i in range(0, len(short), 8192):
                known.update(zip(short[i : i + 8192], self.merge([new[p] for p in short[i : i + 8192]]), strict=True))
        long = {p: np.array(merge_piece(b, self.ranks), np.int32).tobytes() for p, b in new.items() if len(b) > 32}
        known.update(long)
        packed = [b"".join([known[p] for p in pieces]) for pieces in split]
        for piece in long:
            del known[piece]
        return packed


class Decoder:
    """Turns token ids into the bytes that each stands for."""

    def __init__(self, tokens: dict[int, bytes]):
        sizes = np.zeros(max(tokens) + 1, np.int64)
        for rank, token in tokens.items():
            sizes[rank] = len(token)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(tokens[r] for r in sorted(tokens)), np.uint8)

    def __call__(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        return self.bytes[np.repeat(self.starts[ids] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


def _read_file(docs: DataFrame, path: str) -> bytes:
    """A file of the driver's disk, or of any store Spark reads."""
    if os.path.exists(path):
        with open(path, "rb") as f:
            return f.read()
    return bytes(docs.sparkSession.read.format("binaryFile").load(path).select("content").first()[0])


def _per_text(docs: DataFrame, content: bytes, make: Callable, schema: str, *columns: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(content)  # a rank file: under a megabyte for 50,000 tokens

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make(read_ranks(shared.value))
        for batch in slices(batches, 500):
            yield work(batch)

    return docs.select(*columns).mapInArrow(run, schema)


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """The token ids of every whole text: ``(id, ids array<int>)``.

    Special tokens are ordinary text. A null text is empty and has no ids; repeated rows each give a row.
    Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def make(ranks: dict[bytes, int]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        encode = Encoder(ranks, pattern)

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            packed = encode([text or "" for text in batch.column(1).to_pylist()])
            ends = np.cumsum([0] + [len(p) // 4 for p in packed])
            values = pa.array(np.frombuffer(b"".join(packed), np.int32))
            return pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)], ["id", "ids"])

        return work

    return _per_text(docs, _read_file(docs, rank_file), make, f"id {kind}, ids array<int>", id_col, text_col).withColumnRenamed("id", id_col)


def decode_documents(tokens: DataFrame, rank_file: str, ids_col: str = "ids") -> DataFrame:
    """Add the column ``decoded`` (binary) to a table with an array of token ids; null ids decode to no bytes."""
    fields = tokens.schema.simpleString()[len("struct<") : -1]
    at = tokens.columns.index(ids_col)

    def make(ranks: dict[bytes, int]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        decode = Decoder({rank: token for token, rank in ranks.items()})

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = batch.column(at)
            texts = [decode(i.values.to_numpy(zero_copy_only=False)) if i.is_valid else b"" for i in ids]
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

        return work

    return _per_text(tokens, _read_file(tokens, rank_file), make, f"{fields},decoded:binary", *tokens.columns)


def round_trip_digests(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", pattern: str = PATTERN) -> DataFrame:
    """Encode and decode every whole text and return digests instead of the ids and bytes.

    Returns id, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by one space) and
    ``decoded_sha256`` (of the decoded bytes), in lowercase hex. Nulls and repeated rows are treated as in
    ``encode_documents``.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def make(ranks: dict[bytes, int]) -> Callable[[pa.RecordBatch], pa.RecordBatch]:
        encode = Encoder(ranks, pattern)
        decode = Decoder({rank: token for token, rank in ranks.items()})
        decimals = Decoder({rank: b"%d " % rank for rank in ranks.values()})

        def work(batch: pa.RecordBatch) -> pa.RecordBatch:
            ids = [np.frombuffer(packed, np.int32) for packed in encode([text or "" for text in batch.column(1).to_pylist()])]
            return pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([hashlib.sha256(decimals(i)[:-1]).hexdigest() for i in ids], pa.string()),
                    pa.array([hashlib.sha256(decode(i)).hexdigest() for i in ids], pa.string()),
                ],
                ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

        return work

    schema = f"id {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return _per_text(docs, _read_file(docs, rank_file), make, schema, id_col, text_col).withColumnRenamed("id", id_col)
