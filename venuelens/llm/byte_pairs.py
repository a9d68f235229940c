"""Byte-level BPE: texts to token ids and ids back to bytes.

A text is split into pieces by a pattern.  The distinct pieces of a block of
texts lie in padded matrices, one for each range of lengths: a row per piece, a
column per symbol.  In each round every row merges its leftmost pair of the
lowest rank and closes the gap, so that the matrix loses a column; rows without
a pair to merge leave it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from venuelens.llm.tables import read
from venuelens.llm.words import blocks, spread

#: Splits a text into the pieces within which bytes merge.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space at which the pattern always begins a new piece.
_SPACE = re.compile(r" (?=\S)(?<=\S )")
BLOCK_BYTES = 2 << 20
LONG_PIECE = 256
_CELLS = 1 << 20
_NONE = np.int32(2**31 - 1)
_FREE = np.uint64(2**64 - 1)


class _Runs:
    """Many runs of values, kept in one array."""

    def __init__(self, values: np.ndarray, first: np.ndarray, count: np.ndarray):
        self.values, self.first, self.count = values, first, count

    def join(self, at: list[int], sizes: list[int]) -> _Runs:
        """New runs, each made of the next ``sizes`` runs numbered in ``at``."""
        at = np.array(at, np.int64)
        counts = np.append(0, np.cumsum(self.count[at]))
        ends = counts[np.cumsum(np.append(0, sizes).astype(np.int64))]
        return _Runs(self.values[spread(self.first[at], self.count[at])], ends[:-1], np.diff(ends))


class PairTable:
    """Which token two adjacent tokens merge into, in an open hash table."""

    def __init__(self, keys: np.ndarray, tokens: np.ndarray):
        self.bits = max(4, (4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, _FREE)
        self.tokens = np.full(1 << self.bits, _NONE)
        slot, left = self._slot(keys), np.arange(len(keys))
        while len(left):
            at, first = np.unique(slot[left], return_index=True)
            free = self.keys[at] == _FREE
            self.keys[at[free]], self.tokens[at[free]] = keys[left[first[free]]], tokens[left[first[free]]]
            left = left[self.keys[slot[left]] != keys[left]]
            slot[left] = self._next(slot[left])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def _next(self, slot: np.ndarray) -> np.ndarray:
        return (slot + 1) & ((1 << self.bits) - 1)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged token of each pair, or ``_NONE``; negative symbols are padding and merge with nothing."""
        keys = (left.astype(np.uint32).astype(np.uint64) << np.uint64(32)) | right.astype(np.uint32)
        slot = self._slot(keys)
        found, open_ = np.full(keys.shape, _NONE), np.arange(keys.size)
        keys, slot, out = keys.ravel(), slot.ravel(), found.ravel()
        while len(open_):
            there = self.keys[slot]
            hit = there == keys
            out[open_[hit]] = self.tokens[slot[hit]]
            more = ~hit & (there != _FREE)
            open_, keys, slot = open_[more], keys[more], self._next(slot[more])
        return out.reshape(found.shape)


class BytePairs:
    """Encoder and decoder for one table of ranks; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        import regex

        self.split = regex.compile(PATTERN).findall
        self.ranks = ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        keys, tokens = [], []
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None:
                    keys.append(a << 32 | b)
                    tokens.append(rank)
        self.pairs = PairTable(np.array(keys, np.uint64), np.array(tokens, np.int32))
        size = np.zeros(max(ranks.values()) + 1, np.int64)
        size[list(ranks.values())] = [len(t) for t in ranks]
        self.size, self.first = size, np.cumsum(size) - size
        self.bytes = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def _merge_matrix(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge pieces of similar length: all ids in a row, and where each piece's ids begin and how many they are."""
        sizes = np.array([len(p) for p in pieces])
        symbols = np.full((len(pieces), sizes.max()), -1, np.int32)
        symbols[np.arange(symbols.shape[1]) < sizes[:, None]] = self.single[np.frombuffer(b"".join(pieces), np.uint8)]
        merged = self.pairs.find(symbols[:, :-1], symbols[:, 1:])
        rows, ids = np.arange(len(pieces)), []
        first, size, total = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64), 0
        while len(rows):
            at = merged.argmin(axis=1) if merged.shape[1] else np.zeros(len(rows), np.int64)
            token = merged[np.arange(len(rows)), at] if merged.shape[1] else np.full(len(rows), _NONE)
            done = token == _NONE
            if done.any():
                there = symbols[done] >= 0
                ids.append(symbols[done][there])
                size[rows[done]] = n = there.sum(axis=1)
                first[rows[done]] = total + np.cumsum(n) - n
                total += int(n.sum())
                rows, symbols, merged, at, token = rows[~done], symbols[~done], merged[~done], at[~done], token[~done]
            if not len(rows):
                break
            line, columns = np.arange(len(rows)), np.arange(symbols.shape[1])
            symbols[line, at] = token
            symbols = symbols[columns != at[:, None] + 1].reshape(len(rows), -1)
            merged = merged[columns[:-1] != at[:, None]].reshape(len(rows), -1)
            after = at < merged.shape[1]
            merged[line[after], at[after]] = self.pairs.find(token[after], symbols[line[after], at[after] + 1])
            before = at > 0
            merged[line[before], at[before] - 1] = self.pairs.find(symbols[line[before], at[before] - 1], token[before])
        return np.concatenate(ids), first, size

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Merge one long piece with a heap of its pairs, since a round for each merge would take quadratic time."""
        symbols = self.single[np.frombuffer(piece, np.uint8)]
        ranks = self.pairs.find(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks != _NONE)
        heap = ((ranks[at].astype(np.int64) << 32) | at).tolist()
        heapq.heapify(heap)
        symbols, n = symbols.tolist(), len(piece)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merged_into = lru_cache(1 << 16)(lambda a, b: int(self.pairs.find(np.array([a]), np.array([b]))[0]))
        while heap:
            token, i = divmod(heapq.heappop(heap), 1 << 32)
            j = after[i]
            if symbols[i] < 0 or j == n or merged_into(symbols[i], symbols[j]) != token:
                continue
            symbols[i], symbols[j], after[i] = token, -1, after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (new := merged_into(symbols[a], symbols[b])) != _NONE:
                    heapq.heappush(heap, new << 32 | a)
        symbols = np.array(symbols, np.int32)
        return symbols[symbols >= 0]

    def _merge_pieces(self, pieces: list[str]) -> _Runs:
        """The ids of each piece."""
        pieces = [x.encode() for x in pieces]
        first, size = np.zeros(len(pieces), np.int64), np.ones(len(pieces), np.int64)
        whole = np.array([self.ranks.get(x, -1) for x in pieces], np.int32)
        rest, total = np.flatnonzero(whole < 0), int((whole >= 0).sum())
        ids, first[whole >= 0] = [whole[whole >= 0]], np.arange(total)
        sizes = np.array([len(pieces[i]) for i in rest])
        for i in rest[sizes > LONG_PIECE]:
            ids.append(self._merge_long(pieces[i]))
            first[i], size[i] = total, len(ids[-1])
            total += len(ids[-1])
        width, shortest = 4, 0
        while width <= LONG_PIECE:
            bucket = rest[(sizes > shortest) & (sizes <= width)]
            for start in range(0, len(bucket), _CELLS // width):
                part = bucket[start : start + _CELLS // width]
                found, begins, size[part] = self._merge_matrix([pieces[i] for i in part])
                first[part] = begins + total
                ids.append(found)
                total += len(found)
            width, shortest = 2 * width, width
        return _Runs(np.concatenate(ids), first, size)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the number of ids of each text."""
        # Texts are cut at single spaces first, so that the pattern runs once for each distinct word.
        numbers = count()
        begins, words = defaultdict(numbers.__next__), defaultdict(numbers.__next__)
        at, sizes = [], []
        for text in texts:
            begin, *rest = _SPACE.split(text)
            at.append(begins[begin])
            at += map(words.__getitem__, rest)
            sizes.append(len(rest) + 1)
        chunks = dict(zip(begins.values(), begins)) | {i: " " + x for x, i in words.items()}
        number = defaultdict(count().__next__)
        pieces = [[number[x] for x in self.split(chunks[i])] for i in range(len(chunks))]
        merged = self._merge_pieces(list(number)).join([x for found in pieces for x in found], [len(x) for x in pieces])
        found = merged.join(at, sizes)
        return found.values, found.count

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of many rows of ids in a row, and the number of bytes of each."""
        owner = np.repeat(np.arange(len(lengths)), lengths)
        size = self.size[ids]
        return self.bytes[spread(self.first[ids], size)], np.bincount(owner, size, len(lengths)).astype(np.int64)


@lru_cache(maxsize=2)
def load_byte_pairs(path: str) -> BytePairs:
    """Read a file with a token in base64 and its rank on each line."""
    system, name = pafs.FileSystem.from_uri(path)
    with system.open_input_stream(name) as file:
        lines = file.read().splitlines()
    return BytePairs({base64.b64decode(t): int(r) for t, r in (x.split() for x in lines if x)})


def _ends(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.append(0, np.cumsum(lengths)).astype(np.int32))


def _encoded(coder: BytePairs, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and numbers of ids, a few megabytes of texts at a time."""
    yield coder.encode([])
    for block in blocks([pa.RecordBatch.from_arrays([texts], ["text"])], "text", BLOCK_BYTES):
        yield coder.encode([x or "" for x in block["text"].to_pylist()])


def encode_texts(text: Column, path: str) -> Column:
    """Token ids of each text as an array of int.  Special strings are ordinary text; null and empty texts give no ids."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        found = _encoded(load_byte_pairs(path), texts)
        return pa.concat_arrays([pa.ListArray.from_arrays(_ends(lengths), pa.array(ids)) for ids, lengths in found])

    # As a deterministic function it would run again for each later use of its ids.
    return encode.asNondeterministic()(text)


def decode_ids(ids: Column, path: str) -> Column:
    """The bytes that each array of token ids stands for; null gives no bytes."""

    @F.arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        data, sizes = load_byte_pairs(path).decode(ids.flatten().to_numpy(zero_copy_only=False), lengths)
        return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, _ends(sizes).buffers()[1], pa.py_buffer(data)])

    return decode(ids)


def _digests(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """SHA-256, in lower-case hex, of each row's bytes."""
    data, ends = memoryview(data.tobytes()), np.append(0, np.cumsum(lengths)).tolist()
    return pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())


def round_trip(text: Column, path: str) -> Column:
    """Encode each text, decode its ids and keep only a struct: ``n_tokens`` and digests of both.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes.  Null counts as empty.  The ids never
    leave the worker that made them.
    """

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def check(texts: pa.Array) -> pa.Array:
        coder, out = load_byte_pairs(path), []
        for ids, lengths in _encoded(coder, texts):
            data, sizes = coder.decode(ids, lengths)
            out.append(pa.StructArray.from_arrays(
                [pa.array(lengths), _digests(ids.astype("<u4").view(np.uint8), 4 * lengths), _digests(data, sizes)],
                ["n_tokens", "ids_sha256", "decoded_sha256"],
            ))
        return pa.concat_arrays(out)

    # As a deterministic function it would run once for each field.
    return check.asNondeterministic()(text)


def document_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Encode every document and decode its ids again: ``doc_id``, ``n_tokens`` and digests of the ids and of the decoded bytes.

    ``path`` defaults to ``byte_bpe_multi_50k.tiktoken`` in ``$TOKENIZER_DIR``.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = read(spark, root, "documents")
    return docs.select("doc_id", round_trip(F.col("text"), path).alias("found")).select("doc_id", "found.*")
