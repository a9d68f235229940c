"""Documents as token ids in files whose documents can be read one by one.

A file holds one zstandard frame per document (its ids as little-endian unsigned
32-bit integers), then a skippable frame with the document ids, then a skippable
frame with the seek table: each frame's compressed and decompressed size and a
checksum, in zstandard's public seekable layout.  Any zstandard tool can unpack
such a file; :class:`TokenFile` unpacks only the documents asked for.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from venuelens.llm.tables import read, written
from venuelens.llm.words import blocks, hash_slices, spread, text_bytes
from venuelens.sources.sinks import work_dir

END_ID = 2
ENCODE_BYTES = 8 << 20
_TEXT_PART = 1 << 17
_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("checksum", "<u4")])
_DOCUMENT = np.dtype([("doc_id", "<i8"), ("known", "u1")])


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer works on words, so a text's ids are those of its parts cut
    where a word surely begins: at a space before something visible, at a mark
    after a letter, and after a single line end.  Parts that begin with their
    only space are encoded in a row; a token that begins with a space tells
    where a part begins.  The ids of up to ``memory`` distinct parts are kept for
    the next texts.
    """

    def __init__(self, path: str, memory: int = 1_500_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith("Ġ")]] = True
        byte = np.arange(256)
        # Characters of two and three bytes that are white space begin with one of four bytes.
        self.visible = (byte > 32) & ~np.isin(byte, [0xC2, 0xE1, 0xE2, 0xE3])
        self.letter = ((byte >= 65) & (byte <= 90)) | ((byte >= 97) & (byte <= 122))
        self.mark = np.isin(byte, list(b".,;:!?*$&%#"))
        self.memory = memory
        self._forget()

    def _forget(self) -> None:
        self.known, self.first, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, np.uint32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_parts(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all parts, where each part's begin, and how many it has."""
        spaces = np.concatenate([[0], np.cumsum(raw == 32, dtype=np.int32)])
        plain = (raw[start] == 32) & (spaces[end] - spaces[start] == 1)
        row, odd = np.flatnonzero(plain), np.flatnonzero(~plain)
        size = (end - start)[row]
        joined = raw[spread(start[row], size)]
        stops = np.cumsum(size)
        cuts = np.unique(np.searchsorted(stops, np.arange(_TEXT_PART, len(joined), _TEXT_PART), "left"))
        cuts = np.unique([0, *stops[cuts[cuts < len(stops)]].tolist(), len(joined)])
        found = np.concatenate([np.zeros(0, np.uint32), *self._ids([joined[a:b].tobytes().decode() for a, b in zip(cuts, cuts[1:])])])
        opens = np.flatnonzero(self.opens[found])
        if len(opens) != len(row):
            raise ValueError("this tokenizer joins words across spaces")
        rest = self._ids([raw[a:b].tobytes().decode() for a, b in zip(start[odd], end[odd])])
        count, first = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        count[row], first[row] = np.diff(np.append(opens, len(found))), opens
        count[odd] = [len(x) for x in rest]
        first[odd] = len(found) + np.cumsum(count[odd]) - count[odd]
        return np.concatenate([found, *rest]), first, count

    def _learn(self, raw: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Encode the parts whose (ascending) hashes aren't known yet."""
        if len(self.known) + len(hashes) > self.memory:
            self._forget()
        at = np.searchsorted(self.known, hashes)
        new = np.append(self.known, np.uint64(0))[at] != hashes
        new |= at == len(self.known)
        if new.any():
            ids, first, count = self._encode_parts(raw, start[new], end[new])
            self.first = np.insert(self.first, at[new], first + len(self.ids))
            self.count = np.insert(self.count, at[new], count)
            self.known = np.insert(self.known, at[new], hashes[new])
            self.ids = np.concatenate([self.ids, ids])

    def _begins(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        begins = np.zeros(len(raw), bool)
        if len(raw) > 1:
            before, here = raw[:-1], raw[1:]
            begins[:-1] = (before == 32) & self.visible[here]
            begins[1:] |= self.letter[before] & self.mark[here]
            begins[2:] |= (before[1:] == 10) & self.visible[here[1:]] & (raw[:-2] > 32) & (raw[:-2] < 127)
            ends = offsets[1:-1][offsets[1:-1] > 0] - 1
            begins[ends[raw[ends] == 32]] = False  # a space that ends a text stays with it
        begins[offsets[:-1][offsets[:-1] < len(raw)]] = True
        return begins

    def encode(self, texts: pa.Array, end_id: int = END_ID) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, ``end_id`` after each, and where each text's ids begin."""
        raw, offsets = text_bytes(texts)
        start = np.flatnonzero(self._begins(raw, offsets))
        end = np.append(start[1:], len(raw))[: len(start)]
        hashes, one, which = np.unique(hash_slices(raw, start, end), return_index=True, return_inverse=True)
        self._learn(raw, start[one], end[one], hashes)
        at = np.searchsorted(self.known, hashes)
        which = np.insert(which, np.searchsorted(start, offsets[1:]), len(one))
        first, count = np.append(self.first[at], len(self.ids))[which], np.append(self.count[at], 1)[which]
        ends = np.cumsum(count)
        out = np.append(self.ids, np.uint32(end_id))[spread(first, count)]
        return out, np.concatenate([[0], ends[which == len(one)]])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def _skippable(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


class TokenFileWriter:
    """Writes documents one after another; ``close`` adds the document ids and the seek table."""

    def __init__(self, stream):
        self.stream = stream
        self.pack = zstandard.ZstdCompressor(level=1, write_checksum=True).compress
        self.entries: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        frame = self.pack(ids)
        self.stream.write(frame)
        self.entries.append((len(frame), len(ids), xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF))
        self.documents.append((doc_id or 0, doc_id is not None))

    def close(self) -> None:
        self.stream.write(_skippable(_SKIPPABLE, np.array(self.documents, _DOCUMENT).tobytes()))
        footer = struct.pack("<IBI", len(self.entries), 1 << 7, _SEEKABLE)
        self.stream.write(_skippable(_SEEK_TABLE, np.array(self.entries, _ENTRY).tobytes() + footer))
        self.stream.close()


class TokenFile:
    """Random access to the documents of one file; reads the seek table and then only what is asked for."""

    def __init__(self, uri: str):
        system, path = pafs.FileSystem.from_uri(uri)
        self.stream = system.open_input_file(path)
        size = self.stream.size()
        n, flags, magic = struct.unpack("<IBI", self.stream.read_at(9, size - 9))
        if magic != _SEEKABLE or flags != 1 << 7:
            raise ValueError(f"{uri} has no seek table with checksums")
        table = size - 9 - n * _ENTRY.itemsize
        self.entries = np.frombuffer(self.stream.read_at(n * _ENTRY.itemsize, table), _ENTRY)
        self.documents = np.frombuffer(self.stream.read_at(n * _DOCUMENT.itemsize, table - 8 - n * _DOCUMENT.itemsize), _DOCUMENT)
        packed = self.entries["packed"].astype(np.int64)
        self.begin = np.cumsum(packed) - packed
        self.unpack = zstandard.ZstdDecompressor().decompress

    def __len__(self) -> int:
        return len(self.entries)

    def doc_id(self, i: int) -> int | None:
        return int(self.documents["doc_id"][i]) if self.documents["known"][i] else None

    def read(self, i: int) -> np.ndarray:
        """Token ids of the file's document number ``i``."""
        entry = self.entries[i]
        ids = self.unpack(self.stream.read_at(int(entry["packed"]), int(self.begin[i])), max_output_size=int(entry["size"]))
        if len(ids) != entry["size"] or xxhash.xxh64_intdigest(ids) & 0xFFFFFFFF != entry["checksum"]:
            raise ValueError(f"document {i} is damaged")
        return np.frombuffer(ids, "<u4")

    def find(self, doc_id: int) -> list[np.ndarray]:
        """Token ids of every document with this id."""
        return [self.read(int(i)) for i in np.flatnonzero((self.documents["doc_id"] == doc_id) & (self.documents["known"] == 1))]


def write_token_files(documents: DataFrame, folder: str, tokenizer_path: str) -> DataFrame:
    """Encode all texts and write them to files in ``folder``, in ascending order of ``doc_id``.

    Returns the list of files in order: ``part``, ``file``, ``n_documents``,
    ``n_ids`` and ``start``, the number of ids in all files before.  Each task
    writes a file of its own name, and only files of tasks that succeeded are in
    the list, so tasks may be run again.  Null texts count as empty, null ids
    come first, and rows with the same id are in order of their texts.
    """

    listed = pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_documents", pa.int64()), ("n_ids", pa.int64())])

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        uri = f"{folder}/part-{task.partitionId():06d}-{task.taskAttemptId()}.tokens"
        out, n_ids = None, 0
        for block in blocks(batches, "text", ENCODE_BYTES):
            if out is None:
                system, path = pafs.FileSystem.from_uri(uri)
                system.create_dir(os.path.dirname(path), recursive=True)
                out = TokenFileWriter(system.open_output_stream(path))
            ids, at = _encoder(tokenizer_path).encode(block["text"])
            for doc_id, a, b in zip(block["doc_id"].to_pylist(), at, at[1:]):
                out.add(doc_id, ids[a:b].astype("<u4").tobytes())
            n_ids += len(ids)
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist([{"part": task.partitionId(), "file": uri, "n_documents": len(out.entries), "n_ids": n_ids}], listed)

    ordered = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = written(ordered.mapInArrow(write, "part int, file string, n_documents long, n_ids long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back, a row per document: ``doc_id``, ``start`` (ids of all
    documents before it), ``n_tokens`` and ``ids_crc32`` of its ids' bytes."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listed in (x for batch in batches for x in batch.to_pylist()):
            file = TokenFile(listed["file"])
            n = file.entries["size"].astype(np.int64) // 4
            yield pa.RecordBatch.from_arrays([
                pa.array([file.doc_id(i) for i in range(len(file))], pa.int64()),
                pa.array(listed["start"] + np.cumsum(n) - n),
                pa.array(n),
                pa.array([zlib.crc32(file.read(i)) for i in range(len(file))], pa.int64()),
            ], ["doc_id", "start", "n_tokens", "ids_crc32"])

    listed = files.select("part", "file", "start")
    return listed.repartition(max(1, listed.count()), "part").mapInArrow(rows, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_tokens(spark: SparkSession, root: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and describe each from what the files hold.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read(spark, root, "documents"), work_dir(spark, "tokens"), path))
