"""SentencePiece encoding and decoding by a streaming Viterbi search over the pieces of a model."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermart.llm.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
#: The mark that stands for a space in pieces.  Pieces hold it at their start only, or are runs of it.
MARK = "▁"
#: Characters at the end of a piece by which candidates are looked up.
TAIL_CHARS = 3
#: Encoded words kept in each of two stores, the words in use and those used before.
KEPT_WORDS = 150_000
KEPT_PAIRS = 400_000
KEPT_TAILS = 100_000
KEPT_WORD_CHARS = 64
IDLE_SECONDS = 3


class PieceLengths(dict):
    """Lengths of the pieces that a text can end with, longest first, by the text's last characters."""

    def __init__(self, pieces: Iterable[str]):
        super().__init__()
        for piece in pieces:
            self.setdefault(piece[-TAIL_CHARS:], set()).add(len(piece))
        for tail in sorted(self, key=len):
            self[tail] = (*sorted({*self[tail], *self[tail[1:]]}, reverse=True),)

    def __missing__(self, tail: str) -> tuple[int, ...]:
        sizes = self[tail[1:]] if len(tail) > 1 else (1,)
        if len(self) < KEPT_TAILS:
            self[tail] = sizes
        return sizes


def separate_units(pieces: Iterable[str]) -> re.Pattern[str]:
    """A pattern that cuts a text into units that no piece crosses.

    Characters that stand side by side in some piece belong together, directly or through others.  The
    largest such set (a script's letters) is kept apart from all other characters.
    """
    group: dict[str, set[str]] = {}
    for piece in pieces:
        chars = set(piece) - {MARK}
        joined = chars.union(*(group[c] for c in chars if c in group))
        if any(group.get(c) != joined for c in chars):
            group.update(dict.fromkeys(joined, joined))
    letters = "".join(map(re.escape, sorted(max(group.values(), key=len, default={"a"}))))
    return re.compile(f"{MARK}*[{letters}]+|{MARK}*[^{letters}{MARK}]+|{MARK}+")


def packed(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


class PieceCodec(dict):
    """Ids of text units, as bytes of 32-bit numbers, looked up or computed.

    The lattice has a boundary after every character.  Of all pieces that end at a boundary, one
    survives: the piece that the model's merges leave standing beside the piece before it.  So
    following the survivors back gives the ids that the model's own encoder gives, and no text beyond
    the window from the last committed boundary is held.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        special = {
            i for i in range(size)
            if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_unused(i) or self.model.is_byte(i)
        }
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if i not in special}
        self.longest = max(map(len, self.ids), default=1)
        self.texts = {i: piece.replace(MARK, " ") for piece, i in self.ids.items()}
        self.lengths = PieceLengths(self.ids)
        self.units = separate_units(self.ids)
        self.byte_ids = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b"" if i in special else self.model.id_to_piece(i).replace(MARK, " ").encode() for i in range(size)]
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.pairs: dict[tuple[int, int], bool] = {}
        self.older: dict[str, bytes] = {}

    def __missing__(self, unit: str) -> bytes:
        ids = self.older.get(unit) or packed(self.viterbi(unit) if len(unit) > KEPT_WORD_CHARS else self.short_viterbi(unit))
        if len(unit) <= KEPT_WORD_CHARS:
            if len(self) >= KEPT_WORDS:
                self.older = dict(self)
                self.clear()
            self[unit] = ids
        return ids

    def stand(self, left: int, right: int) -> bool:
        """Whether two pieces stay as they are side by side; characters without a piece (-1) always do."""
        if len(self.pairs) >= KEPT_PAIRS:
            self.pairs.clear()
        # A line break first: the model puts a space before a text, which must not join these pieces.
        stay = min(left, right) < 0 or self.model.encode("\n" + self.texts[left] + self.texts[right])[-2:] == [left, right]
        self.pairs[left, right] = stay
        return stay

    def short_viterbi(self, text: str) -> list[int]:
        """As :meth:`viterbi`, for a text within one window, which needs no boundary committed early."""
        known, pairs, lengths = self.ids.get, self.pairs.get, self.lengths
        pieces, backs = [-1], [0]
        for end in range(1, len(text) + 1):
            for size in lengths[text[end - TAIL_CHARS : end] if end > TAIL_CHARS else text[:end]]:
                if size <= end:
                    piece = known(text[end - size : end], -1)
                    if piece >= 0 or size == 1:
                        stay = pairs((pieces[end - size], piece))
                        if stay or (stay is None and self.stand(pieces[end - size], piece)):
                            break
            pieces.append(piece)
            backs.append(end - size)
        return self.path(text, 0, len(text), pieces, backs)

    def viterbi(self, text: str) -> Iterator[int]:
        """Ids of ``text``, given out as soon as all surviving paths share a boundary."""
        base, pieces, backs = 0, [-1], [0]  # of boundaries from ``base`` on: the surviving piece, and its start
        window = 4 * self.longest
        known, pairs, lengths = self.ids.get, self.pairs, self.lengths
        for end in range(1, len(text) + 1):
            for size in lengths[text[max(0, end - TAIL_CHARS) : end]]:
                start = end - size
                if start < base:
                    continue
                piece = known(text[start:end], -1)
                if piece >= 0 or size == 1:
                    left = pieces[start - base]
                    stay = pairs.get((left, piece))
                    if stay or (stay is None and self.stand(left, piece)):
                        break
            pieces.append(piece)
            backs.append(start)
            if end - base >= window and (shared := self.shared_boundary(base, end, backs)) > base:
                yield from self.path(text, base, shared, pieces, backs)
                pieces, backs, base = pieces[shared - base :], backs[shared - base :], shared
        yield from self.path(text, base, len(text), pieces, backs)

    def shared_boundary(self, base: int, end: int, backs: list[int]) -> int:
        """The last boundary on the paths of all boundaries that a later piece can start from."""
        heads = set(range(max(base, end - self.longest + 1), end + 1))
        while len(heads) > 1:
            last = max(heads)
            heads.remove(last)
            heads.add(backs[last - base] if last > base else base)
        return heads.pop()

    def path(self, text: str, base: int, end: int, pieces: list[int], backs: list[int]) -> list[int]:
        found: list[int] = []
        while end > base:
            piece, start = pieces[end - base], backs[end - base]
            found.extend([piece] if piece >= 0 else [self.byte_ids[b] for b in reversed(text[start:end].encode("utf-8", "replace"))])
            end = start
        return found[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text.  A mark that the text itself holds is kept by its bytes."""
        if not text:
            return np.zeros(0, np.int32)
        parts = []
        for part in re.split(f"({MARK}+)", " " + text):
            if part[:1] == MARK:
                parts.append(packed(self.byte_ids[b] for b in part.encode()))
            else:
                parts.extend(map(self.__getitem__, self.units.findall(part.replace(" ", MARK))))
        return np.frombuffer(b"".join(parts), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that ``ids`` stand for."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


@lru_cache(maxsize=1)
def codec_of(model: bytes) -> PieceCodec:
    """The codec of a model, kept with its words between a worker's tasks."""
    return PieceCodec(model)


@contextmanager
def borrowed_codec(model: bytes) -> Iterator[PieceCodec]:
    """The worker's codec, which it forgets when no task has asked for it for a while.

    Workers outlive the job that they were started for; the next one needs their memory.
    """
    global _FORGET
    _FORGET.cancel()
    try:
        yield codec_of(model)
    finally:
        _FORGET = Timer(IDLE_SECONDS, codec_of.cache_clear)
        _FORGET.daemon = True
        _FORGET.start()


_FORGET = Timer(0, codec_of.cache_clear)


def model_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def encode_pieces(docs: DataFrame, model_file: str, check: bool = False) -> DataFrame:
    """``docs`` with ``piece_ids``, the ids of each whole text.

    Null texts have null ids and empty texts none.  With ``check``, ``restored`` tells whether the ids
    decode to the text, which a null text does.  Other columns stay; those already named ``piece_ids``,
    and ``restored`` with ``check``, are replaced.
    """
    added = {"piece_ids": T.ArrayType(T.IntegerType())} | ({"restored": T.BooleanType()} if check else {})
    kept = docs.drop(*added)
    model = docs.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_codec(model.value) as codec:
            for part in small_batches(batches):
                texts = part.column("text").to_pylist()
                ids = [None if t is None else codec.encode(t) for t in texts]
                columns = [*part.columns, pa.array(ids, pa.list_(pa.int32()))]
                if check:
                    columns.append(pa.array([t is None or codec.decode(i.tolist()) == t for t, i in zip(texts, ids, strict=True)]))
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, *added])

    return kept.mapInArrow(encode, T.StructType([*kept.schema, *(T.StructField(name, kind) for name, kind in added.items())]))


def decode_pieces(encoded: DataFrame, model_file: str, column: str = "decoded") -> DataFrame:
    """``encoded`` with the text that its ``piece_ids`` stand for; null where they are null."""
    kept = encoded.drop(column)
    model = encoded.sparkSession.sparkContext.broadcast(Path(model_file).read_bytes())

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with borrowed_codec(model.value) as codec:
            for part in small_batches(batches):
                texts = [codec.decode(x.values.to_numpy().tolist()) if x.is_valid else None for x in part.column("piece_ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, column])

    return kept.mapInArrow(decode, T.StructType([*kept.schema, T.StructField(column, T.StringType())]))


def encoded_documents(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, model_path(folder), check=True)
    return encoded.select("doc_id", F.size("piece_ids").alias("n_ids"), "piece_ids", "restored")
