"""SentencePiece BPE encoding and decoding of whole texts.

A merge-type (BPE) model gives every prefix of a text exactly one last token. The encoder
therefore scans a text once: an automaton lists the pieces that end at each position, and a
piece becomes the position's last token when it is compatible with the last token of the
prefix before it, that is, when merging the two pieces' characters would leave the border
between them alone. The ids are read off backwards from the end.

Pieces of such models hold the space mark only at their start, so a text splits at spaces
into chunks that encode independently; each task keeps a bounded table of chunks it has seen.

Missing and empty texts encode to no ids. Ids decode to the text they came from; missing ids
decode to an empty text, and unknown ids raise an error.
"""

from __future__ import annotations

import functools
import math
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from strata.llm.word_tables import WordTable
from strata.session import ship_package

SPACE = "▁"
TABLE_BYTES = 96 << 20  # of the table of words that a task keeps
MAX_PAIRS = 300_000  # pairs of pieces whose compatibility a task remembers
ROWS = 256  # texts whose words and ids are held at once
JOINTS = ".,\n"


def _bytes_of_pieces(sp: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """What each id stands for in a decoded text."""
    texts = []
    for i in range(sp.get_piece_size()):
        if sp.is_byte(i):
            texts.append(bytes([int(sp.id_to_piece(i)[3:5], 16)]))
        elif sp.is_control(i):
            texts.append(b"")
        else:
            texts.append(" ⁇ ".encode() if sp.is_unknown(i) else sp.id_to_piece(i).replace(SPACE, " ").encode())
    return texts


class PieceCodec:
    """The tables by which one model encodes."""

    def __init__(self, model_file: str):
        sp = self.processor = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(sp.get_piece_size())
        self.byte_ids = {int(sp.id_to_piece(i)[3:5], 16): i for i in every if sp.is_byte(i)}
        plain = {sp.id_to_piece(i).replace(SPACE, " "): i for i in every
                 if not (sp.is_byte(i) or sp.is_control(i) or sp.is_unknown(i))}
        self.ranks = {piece: -sp.get_score(i) for piece, i in plain.items()}
        self.letters = {piece for piece in plain if len(piece) == 1}
        if len(self.byte_ids) != 256 or any(" " in piece.lstrip(" ") or not self.letters.issuperset(piece)
                                            for piece in plain):
            raise ValueError(f"{model_file} is not a BPE model with byte fallback and leading space marks")
        self.sizes, self.left, self.right = [0] * len(every), {}, {}
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece, i in plain.items():
            whole, self.left[i], self.right[i] = self._borders(piece)
            self.sizes[i] = len(piece)
            if whole:
                automaton.add_word(piece, i)
        automaton.make_automaton()
        self.automaton = automaton
        self.pairs: dict[int, bool] = {}
        # No piece joins a letter to these marks, so words split there as well.
        joints = "".join(re.escape(c) for c in JOINTS if not any(re.search(
            rf"[^\W\d_]{re.escape(c)}|{re.escape(c)}[^\W\d_]", piece) for piece in plain))
        self.split = re.compile(rf" ?[^\W\d_]+(?=[{joints}])|[{joints}]+(?=[^\W\d_])|.+" if joints else ".+", re.S).findall
        self.words = WordTable(self._encode_word, TABLE_BYTES)

    def _borders(self, piece: str) -> tuple[bool, list, list]:
        """Merge the characters of a piece. Returns whether they end up as one symbol, and the
        first and the last symbols over time, each with the rank of the merge that ends it."""
        symbols, left, right, now = list(piece), [], [], -math.inf
        while len(symbols) > 1:
            rank, k = min((self.ranks.get(symbols[k] + symbols[k + 1], math.inf), k) for k in range(len(symbols) - 1))
            if rank == math.inf:
                break
            now = max(now, rank)
            if k == 0:
                left.append((symbols[0], now))
            if k == len(symbols) - 2:
                right.append((symbols[-1], now))
            symbols[k : k + 2] = [symbols[k] + symbols[k + 1]]
        return len(symbols) == 1, [*left, (symbols[0], math.inf)], [*right, (symbols[-1], math.inf)]

    def forget(self) -> None:
        """Drop what was remembered of words and pairs, so that an idle worker holds little."""
        self.words.clear()
        self.pairs.clear()

    def compatible(self, a: int, b: int) -> bool:
        """Whether the border between pieces ``a`` and ``b`` survives when their text is merged.

        Symbols that meet at the border merge if that merge ranks before those that end them
        inside their own piece; of equal ranks the leftmost merge goes first."""
        rights, lefts, i, j = self.right[a], self.left[b], 0, 0
        while True:
            (x, x_ends), (y, y_ends) = rights[i], lefts[j]
            rank = self.ranks.get(x + y, math.inf)
            if rank < x_ends and rank <= y_ends and rank < math.inf:
                return False
            if x_ends == y_ends == math.inf:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def _parse(self, part: str) -> bytes:
        """The packed ids of a text that starts with its only spaces and holds known characters."""
        last, pairs, sizes, found = [-1] * (len(part) + 1), self.pairs, self.sizes, -1
        for end, piece in self.automaton.iter(part):
            if end == found:  # this prefix has its last token
                continue
            start = end + 1 - sizes[piece]
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = before << 24 | piece
                fits = pairs.get(pair)
                if fits is None:
                    if len(pairs) >= MAX_PAIRS:
                        pairs.clear()
                    fits = pairs[pair] = self.compatible(before, piece)
                if not fits:
                    continue
            last[end + 1] = piece
            found = end
        ids, end = [], len(part)
        while end:
            ids.append(last[end])
            end -= sizes[last[end]]
        return array("i", ids[::-1]).tobytes()

    def _encode_part(self, part: str) -> bytes:
        if self.letters.issuperset(part):
            return self._parse(part)
        return b"".join(self._parse(run) if run[0] in self.letters else array("i", map(self.byte_ids.get, run.encode())).tobytes()
                        for run in _runs(part, self.letters))  # no piece reaches over unknown characters

    def _encode_word(self, word: str) -> bytes:
        """Encode a word and the space before it, which the table of words leaves out."""
        first, *rest = self.split(" " + word)
        return self.words[first[1:]] + b"".join(map(self._encode_part, rest)) if rest else self._encode_part(first)

    def encode(self, text: str) -> bytes:
        """The ids of one text as packed 32-bit integers."""
        normal = self.processor.normalize(text).replace(SPACE, " ")
        if not normal.startswith(" "):
            return self._encode_part(normal) if normal else b""
        words = [run[1:] for run in re.findall(" +[^ ]*", normal)] if "  " in normal else normal[1:].split(" ")
        return b"".join(map(self.words.__getitem__, words))


def _runs(chunk: str, letters: set[str]) -> list[str]:
    """Split a chunk into the longest runs of characters inside or outside ``letters``."""
    runs, start = [], 0
    for k in range(1, len(chunk) + 1):
        if k == len(chunk) or (chunk[k] in letters) != (chunk[start] in letters):
            runs.append(chunk[start:k])
            start = k
    return runs


@functools.lru_cache(maxsize=2)
def _codec(model_file: str) -> PieceCodec:
    return PieceCodec(model_file)


@functools.lru_cache(maxsize=2)
def _pieces(model_file: str) -> pa.BinaryArray:
    return pa.array(_bytes_of_pieces(sentencepiece.SentencePieceProcessor(model_file=model_file)), pa.binary())


def _encoded(codec: PieceCodec, texts: pa.StringArray) -> pa.ListArray:
    packed = [codec.encode(t) if t else b"" for t in texts.to_pylist()]
    offsets = np.cumsum([0, *map(len, packed)]) // 4
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(packed), np.int32)))


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Batches of few texts, so that what a task makes of them can leave it before the next ones come."""
    for batch in batches:
        for start in range(0, len(batch), ROWS):
            yield batch.slice(start, ROWS)


def _decoded(pieces: pa.BinaryArray, ids: pa.ListArray) -> pa.StringArray:
    """The texts of the ids, without the space that encoding puts before a text."""
    found = pieces.take(ids.flatten())
    if found.null_count:
        raise ValueError("a token id is missing")
    ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)])
    texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"")
    texts = pc.if_else(pc.starts_with(texts, b" "), pc.binary_replace_slice(texts, 0, 1, b""), texts)
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:  # ids of single bytes that are no characters together
        return pa.array([text.decode("utf-8", "replace") for text in texts.to_pylist()], pa.string())


def with_piece_ids(df: DataFrame, model_file: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add column ``ids`` (array of int) with the tokens of ``text``, without begin or end ids.

    ``model_file`` must be readable on every executor. A column already named ``ids`` is replaced.
    """
    ship_package(df.sparkSession)

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model_file)
        for texts in _slices(batches):
            yield _encoded(codec, texts)
        codec.forget()

    return df.withColumn(ids, encode(text))


def with_decoded_text(df: DataFrame, model_file: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add column ``text`` decoded from the tokens in ``ids``. A column of that name is replaced."""
    ship_package(df.sparkSession)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = _pieces(model_file)
        for batch in batches:
            yield _decoded(pieces, batch)

    return df.withColumn(text, decode(ids))


def with_round_trip(df: DataFrame, model_file: str, text: str = "text", codec: str = "codec") -> DataFrame:
    """Add column ``codec`` with the tokens of ``text``, as ``ids``, and the text ``decoded`` from them.

    The result is that of ``with_piece_ids`` and ``with_decoded_text``, but one Python worker does both,
    which takes less memory than one for each. A column of that name is replaced."""
    ship_package(df.sparkSession)

    @arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables, pieces = _codec(model_file), _pieces(model_file)
        for texts in _slices(batches):
            ids = _encoded(tables, texts)
            yield pa.StructArray.from_arrays([ids, _decoded(pieces, ids)], ["ids", "decoded"])
        tables.forget()

    return df.withColumn(codec, both(text))
