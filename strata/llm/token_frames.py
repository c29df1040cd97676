"""Token files: documents' token ids in independent zstandard frames with a seek table.

A file is a row of zstandard frames, each holding the little-endian unsigned 32-bit ids of
some consecutive documents, and ends with a seek table in a skippable frame: per frame its
compressed size, its plain size and the low 32 bits of the XXH64 of its plain bytes, then the
number of frames, a flag byte and the closing magic number. This is the public "zstd seekable"
layout, so ordinary zstandard tools can unpack a file from start to end, while a reader of one
document fetches and checks only the frames that hold it.

Spark sorts the documents by id over the cluster; each task writes the file of its range and
returns an index row per document. Files get a new name with every attempt, and readers go by
the index alone, so files of lost attempts are never read.
"""

from __future__ import annotations

import functools
import re
import struct
import uuid
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tokenizers
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.word_tables import WordTable
from strata.session import new_run_dir, ship_package

FRAME_BYTES = 1 << 20  # plain bytes after which a frame is closed; a longer document fills its own
SKIPPABLE, SEEKABLE, CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
TABLE_BYTES = 112 << 20  # of each table of words that a task keeps
INDEX = "doc_id long, part int, file string, offset long, n_tokens long"
# White space as the tokenizer's pattern knows it, which differs from that of Python's \s.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# Words with the space before them, split only where the tokenizer itself always splits.
WORDS = re.compile(rf" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[ .,\n]|\Z)|[.,](?=[ \n]|\Z)| ?[^{WHITE}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


class ByteCodec:
    """Byte-level BPE of one tokenizer file."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = tokenizers.Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

        # Byte-level models spell each byte as one printable character.
        plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        spelt = {b: chr(b) for b in plain}
        self.spelling = spelt | {b: chr(256 + k) for k, b in enumerate(b for b in range(256) if b not in spelt)}
        self.words, self.parts = WordTable(self._encode_word, TABLE_BYTES), WordTable(self._encode, TABLE_BYTES)

    def _encode(self, text: str) -> bytes:
        if text.removeprefix(" ").isalpha():  # one word, which the model takes as it is
            spelt = text.encode().decode("latin-1").translate(self.spelling)
            return array("I", [t.id for t in self.tokenizer.model.tokenize(spelt)]).tobytes()
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _encode_parts(self, text: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, WORDS.findall(text)))

    def _encode_word(self, word: str) -> bytes | None:
        """Encode a word and the space before it, which the table of words leaves out; None if its
        ids depend on the words around it, as those of white space do."""
        if word.isalpha():
            return self._encode(" " + word)
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        first, *rest = WORDS.findall(" " + word)
        start = self.words[first[1:]] if first[1:].isalpha() else self.parts[first]  # a word is kept once, with or without marks after it
        return start + b"".join(map(self.parts.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):  # these are found before words are
            return self._encode(text)
        first, *words = text.split(" ")
        if first and not first[-1].isspace():
            try:
                return self._encode_parts(first) + b"".join(map(self.words.__getitem__, words))
            except TypeError:  # a word without ids of its own
                pass
        return self._encode_parts(text)


@functools.lru_cache(maxsize=2)
def _codec(tokenizer_file: str) -> ByteCodec:
    return ByteCodec(tokenizer_file)


class FrameWriter:
    """Writes one token file to a stream."""

    def __init__(self, stream):
        self.stream, self.zstd = stream, zstandard.ZstdCompressor(level=3)
        self.plain, self.entries = bytearray(), []

    def add(self, tokens: bytes) -> None:
        self.plain += tokens
        if len(self.plain) >= FRAME_BYTES:
            self._close_frame()

    def _close_frame(self) -> None:
        if self.plain:
            plain = bytes(self.plain)
            self.entries.append((self.stream.write(packed := self.zstd.compress(plain)) and len(packed), len(plain),
                                 xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
            self.plain.clear()

    def finish(self) -> None:
        self._close_frame()
        table = b"".join(struct.pack("<III", *e) for e in self.entries)
        table += struct.pack("<IBI", len(self.entries), CHECKSUMS, SEEKABLE)
        self.stream.write(struct.pack("<II", SKIPPABLE, len(table)) + table)


class FrameReader:
    """Reads byte ranges of one token file, unpacking only the frames that hold them."""

    def __init__(self, stream):
        self.stream, self.held = stream, (-1, b"")
        stream.seek(stream.size() - 9)
        frames, flags, magic = struct.unpack("<IBI", stream.read(9))
        if magic != SEEKABLE or flags != CHECKSUMS:
            raise ValueError("not a token file: it has no seek table with checksums")
        stream.seek(stream.size() - 9 - 12 * frames)
        table = np.frombuffer(stream.read(12 * frames), "<u4").reshape(-1, 3)
        self.starts = np.cumsum([0, *table[:, 0]], dtype=np.int64)
        self.plain = np.cumsum([0, *table[:, 1]], dtype=np.int64)
        self.sums = table[:, 2]

    def _frame(self, k: int) -> bytes:
        if self.held[0] != k:
            self.stream.seek(int(self.starts[k]))
            plain = zstandard.ZstdDecompressor().decompress(self.stream.read(int(self.starts[k + 1] - self.starts[k])))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != self.sums[k]:
                raise ValueError(f"frame {k} of a token file is damaged: its checksum differs")
            self.held = k, plain
        return self.held[1]

    def read(self, start: int, size: int) -> bytes:
        found, k = [], int(np.searchsorted(self.plain, start, "right")) - 1
        while size > 0:
            at = start - int(self.plain[k])
            found.append(self._frame(k)[at : at + size])
            start, size, k = start + len(found[-1]), size - len(found[-1]), k + 1
        return b"".join(found)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write their tokens, each document ended by ``end_id``.

    Returns the stored index: per document its file, its place in it and its number of tokens, with
    ``start``, the number of tokens of all documents before it in ascending order of doc_id.
    Missing texts count as empty. Repeated ids are kept, ordered by text; a missing id comes first.
    ``folder`` must be one that all executors reach; by default it is a new one in the shared
    folder of the session. No documents give an empty index and no file.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or new_run_dir(spark, "tokens")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec, part, writer, offset = _codec(tokenizer_file), TaskContext.get().partitionId(), None, 0
        name = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens"
        end = struct.pack("<I", end_id)
        for batch in batches:
            if writer is None:
                store, path = _open(name)
                store.create_dir(path.rpartition("/")[0])
                writer = FrameWriter(store.open_output_stream(path))
            sizes = []
            for text in batch.column("text"):
                tokens = codec.encode(text.as_py() or "") + end
                writer.add(tokens)
                sizes.append(len(tokens) // 4)
            ends = offset + np.cumsum(sizes, dtype=np.int64)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([part] * n, pa.int32()), pa.array([name] * n), pa.array(ends - sizes),
                 pa.array(sizes, pa.int64())], ["doc_id", "part", "file", "offset", "n_tokens"])
            offset = int(ends[-1]) if n else offset
        if writer is not None:
            writer.finish()
            writer.stream.close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    # One row per file: the tokens in the files before it.
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("in_file"))
    files = files.select("part", (F.sum("in_file").over(Window.orderBy("part")) - F.col("in_file")).alias("before"))
    return index.join(files, "part").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "file", "offset")


def read_tokens(index: DataFrame) -> DataFrame:
    """Add ``tokens`` to rows of the index: the document's ids as read from its file, in packed form.

    Any part of the index may be given; only the frames of its documents are unpacked and checked.
    """
    ship_package(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, reader = None, None
        for batch in batches:
            found = []
            for file, offset, size in zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "n_tokens")), strict=True):
                if file != name:
                    store, path = _open(file)
                    name, reader = file, FrameReader(store.open_input_file(path))
                found.append(reader.read(4 * offset, 4 * size))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.binary())], [*batch.schema.names, "tokens"])

    names = ["doc_id", "start", "n_tokens", "file", "offset"]
    return index.select(names).mapInArrow(read, "doc_id long, start long, n_tokens long, file string, offset long, tokens binary")
