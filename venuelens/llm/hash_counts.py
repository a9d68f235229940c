"""Counts of 64-bit keys, summed by Spark and kept as sorted arrays in files.

A key's highest bits name its shard, so that the shards in order hold all keys in
order.  Tasks send each shard's keys and counts as two packed columns, and one
task per shard adds them up and writes a file.  Workers map the files into
memory and read only the pages they look at.

A file leaves out what a key's place tells: keys are listed in buckets by the bits
after the shard's, with only their other bits.  Counts are numbers of entries in a
table of the distinct ones.
"""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame

from venuelens.sources.sinks import released_shuffles

PACKED = "shard long, keys binary, counts binary"
_HELD = 1_500_000


def shard_bits(n_bytes: int, per_shard: int = 8 << 20) -> int:
    """Bits of a shard's number, so that a shard gets the keys of about ``per_shard`` bytes of text."""
    return max(1, int(n_bytes // per_shard).bit_length())


def to_planes(x: np.ndarray) -> bytes:
    """The bytes of an array, those of equal weight together, which compresses well if its values are sorted or small."""
    return x.view(np.uint8).reshape(-1, x.itemsize).T.tobytes()


def from_planes(data: pa.Scalar, kind: type | np.dtype) -> np.ndarray:
    """Undo :func:`to_planes` for one value of a binary column."""
    planes = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def as_codes(which: np.ndarray, n: int) -> np.ndarray:
    """Numbers below ``n`` in as few bytes as they need."""
    return which.astype(np.min_scalar_type(max(0, n - 1)))


def sum_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts summed."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def pack_counts(parts: Iterable[np.ndarray], bits: int) -> Iterator[pa.RecordBatch]:
    """Count keys that come in parts and pack the counts by shard, some millions of keys at a time."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def packed() -> Iterator[pa.RecordBatch]:
        keys, counts = sum_counts(*map(np.concatenate, zip(*held)))
        held.clear()
        shard = (keys >> np.uint64(64 - bits)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])).tolist() if len(keys) else []
        counts = counts.astype(np.uint32)
        for i in range(0, len(cuts), 64):
            ends = [*cuts, len(keys)][i + 1 : i + 65]
            spans = list(zip(cuts[i : i + 64], ends))
            yield pa.RecordBatch.from_arrays([
                pa.array(shard[[a for a, _ in spans]]),
                pa.array([to_planes(keys[a:b]) for a, b in spans], pa.binary()),
                pa.array([to_planes(counts[a:b]) for a, b in spans], pa.binary()),
            ], ["shard", "keys", "counts"])

    for part in parts:
        keys, counts = np.unique(part, return_counts=True)
        held.append((keys, counts))
        if sum(len(k) for k, _ in held) > _HELD:
            yield from packed()
    if held:
        yield from packed()


def unpack_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The summed counts of one shard's packed rows."""
    keys = [from_planes(x, np.uint64) for x in rows["keys"]]
    counts = [from_planes(x, np.uint32).astype(np.int64) for x in rows["counts"]]
    return sum_counts(np.concatenate(keys), np.concatenate(counts))


def save_arrays(folder: str, name: str, *arrays: np.ndarray) -> str:
    """Write arrays one after another into a file that no other run of the task writes; returns its address."""
    uri = f"{folder}/{name}-{TaskContext.get().taskAttemptId()}.bin"
    system, path = pafs.FileSystem.from_uri(uri)
    system.create_dir(os.path.dirname(path), recursive=True)
    with system.open_output_stream(path) as out:
        for x in arrays:
            out.write(np.ascontiguousarray(x).data)
    return uri


def map_file(uri: str) -> np.ndarray:
    """A file's bytes, mapped into memory; from a remote store they are copied to a nameless local file first."""
    system, path = pafs.FileSystem.from_uri(uri)
    if isinstance(system, pafs.LocalFileSystem):
        return np.memmap(path, np.uint8, "r")
    with tempfile.TemporaryFile() as local, system.open_input_stream(path) as source:
        shutil.copyfileobj(source, local)
        return np.memmap(local, np.uint8, "r")


@dataclass
class CountFiles:
    """Where the shards of a key count lie: number, address and keys of each.

    Only the first ``key_bits`` bits of keys are in use; the others are zero.
    """

    bits: int
    shards: list[tuple[int, str, int]]
    key_bits: int = 64

    def __len__(self) -> int:
        return sum(n for _, _, n in self.shards)


class Shard:
    """The keys and counts in one file."""

    def __init__(self, uri: str, number: int, n: int, bits: int, key_bits: int):
        self.number, self.n, self.bits, self.unused = number, n, bits, np.uint64(64 - key_bits)
        self.bucket_bits, width = _layout(n, bits, key_bits)
        data, at = map_file(uri), 4 * ((1 << self.bucket_bits) + 1)
        self.first = data[:at].view(np.uint32)
        # Eight bytes are read for each key, of which its own come first.
        self.rest = np.ndarray((n,), "<u8", data, at, (width,))
        self.mask = np.uint64((1 << 8 * width) - 1)
        at += n * width + 8
        n_values = int(data[at : at + 8].copy().view(np.int64)[0])
        self.values = data[at + 8 : at + 8 + 4 * n_values].copy().view(np.uint32)
        self.codes = data[at + 8 + 4 * n_values :].view(np.min_scalar_type(max(0, n_values - 1)))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the keys are here, and their places."""
        bucket, rest = _split(keys, self.bits, self.bucket_bits, self.unused)
        low, end = self.first[bucket].astype(np.int64), self.first[bucket + 1].astype(np.int64)
        high = end.copy()
        for _ in range(int((high - low).max(initial=0)).bit_length()):
            middle = (low + high) >> 1
            less = (self.rest[np.minimum(middle, self.n - 1)] & self.mask) < rest
            less &= low < high
            low, high = np.where(less, middle + 1, low), np.where(less, high, middle)
        hit = np.flatnonzero(low < end)
        hit = hit[(self.rest[low[hit]] & self.mask) == rest[hit]]
        return hit, low[hit]

    def counts(self) -> np.ndarray:
        return self.values[self.codes]

    def keys(self) -> np.ndarray:
        buckets = np.repeat(np.arange(1 << self.bucket_bits, dtype=np.uint64), np.diff(self.first.astype(np.int64)))
        known = np.uint64(self.number << self.bucket_bits) | buckets
        return known << np.uint64(64 - self.bits - self.bucket_bits) | (self.rest & self.mask) << self.unused


def _layout(n: int, bits: int, key_bits: int) -> tuple[int, int]:
    """Bits that number a shard's buckets, of about 8 to 16 keys each, and bytes for the rest of a key."""
    bucket_bits = max(0, min(n.bit_length() - 4, key_bits - bits))
    return bucket_bits, max(1, -(-(key_bits - bits - bucket_bits) // 8))


def _split(keys: np.ndarray, bits: int, bucket_bits: int, unused: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each key and the bits that its shard and bucket don't tell."""
    after = np.uint64(64 - bits - bucket_bits)
    bucket = (keys >> after & np.uint64((1 << bucket_bits) - 1)).astype(np.int64)
    return bucket, (keys & ((np.uint64(1) << after) - np.uint64(1))) >> unused


def save_counts(packed: DataFrame, bits: int, folder: str, name: str, key_bits: int = 64) -> CountFiles:
    """Add up packed counts and write a file per shard."""

    def save(rows: pa.Table) -> pa.Table:
        shard = rows["shard"][0].as_py()
        keys, counts = unpack_counts(rows)
        bucket_bits, width = _layout(len(keys), bits, key_bits)
        bucket, rest = _split(keys, bits, bucket_bits, np.uint64(64 - key_bits))
        first = np.searchsorted(bucket, np.arange((1 << bucket_bits) + 1)).astype(np.uint32)
        values, which = np.unique(counts, return_inverse=True)
        file = save_arrays(
            folder, f"{name}-{shard}", first, rest.view(np.uint8).reshape(-1, 8)[:, :width], np.zeros(8, np.uint8),
            np.array([len(values)]), values.astype(np.uint32), as_codes(which, len(values)),
        )
        return pa.table({"shard": pa.array([shard], pa.int64()), "file": [file], "n": pa.array([len(keys)], pa.int64())})

    with released_shuffles(packed.sparkSession):
        found = packed.groupBy("shard").applyInArrow(save, "shard long, file string, n long").collect()
    return CountFiles(bits, sorted(map(tuple, found)), key_bits)


class CountReader:
    """Looks keys up in the files of a :class:`CountFiles`."""

    def __init__(self, files: CountFiles):
        self.files = files
        self.first: dict[int, int] = {}
        self.closed = {shard: (uri, shard, n) for shard, uri, n in files.shards}
        self.open: dict[int, Shard] = {}
        total = 0
        for shard, _, n in files.shards:
            self.first[shard] = total
            total += n

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank among all keys (-1 if absent) and count (0 if absent) of ascending ``keys``."""
        rank, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        shard = (keys >> np.uint64(64 - self.files.bits)).astype(np.int64)
        cuts = np.flatnonzero(np.append(True, shard[1:] != shard[:-1])).tolist() if len(keys) else []
        for a, b in zip(cuts, [*cuts[1:], len(keys)]):
            if (s := int(shard[a])) in self.closed:
                if s not in self.open:
                    self.open[s] = Shard(*self.closed[s], self.files.bits, self.files.key_bits)
                there = self.open[s]
                hit, at = there.find(keys[a:b])
                rank[a + hit], count[a + hit] = self.first[s] + at, there.values[there.codes[at]]
        return rank, count
