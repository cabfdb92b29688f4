"""SentencePiece ids by a streaming Viterbi search, and back.

The best segmentation is the one with the highest sum of piece scores. The search keeps back-pointers
only for the text since the last settled boundary: whenever the paths to all places from which a piece
may still start share a boundary, the ids before it are final and are handed out. A text of any length
is thus encoded with a short window. In vocabularies where no piece continues after a
space, every space settles all paths, so words are looked up in a cache of finished ones.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# What a character without a piece scores below the worst piece.
UNKNOWN_PENALTY = 10.0
BEGINNING, NOTHING = (-1, 0.0), (-2, 0.0)
CACHED_WORDS, CACHED_LENGTH = 1 << 19, 64


class Vocabulary(NamedTuple):
    """Ids of the 256 bytes, the bytes that each id stands for, and the pieces with ids and scores.

    ``starts`` also holds the beginnings of pieces that are none themselves, as ``BEGINNING``.
    """

    starts: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    texts: tuple[bytes, ...]
    longest: int
    unknown: float
    breaks_at_spaces: bool


def with_beginnings(pieces: dict[str, tuple[int, float]]) -> dict[str, tuple[int, float]]:
    return {piece[:k]: BEGINNING for piece in pieces for k in range(1, len(piece))} | pieces


def load_vocabulary(model_file: str) -> Vocabulary:
    """Read a SentencePiece model that has byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces, byte_ids, texts = {}, [0] * 256, []
    for k in range(model.get_piece_size()):
        piece = model.id_to_piece(k)
        if model.is_byte(k):
            byte = int(piece[3:-1], 16)
            byte_ids[byte] = k
            texts.append(bytes([byte]))
        elif model.is_control(k) or model.is_unknown(k) or model.is_unused(k):
            texts.append(b"")
        else:
            pieces[piece] = (k, model.get_score(k))
            texts.append(piece.replace(SPACE, " ").encode())
    if not all(byte_ids):
        raise ValueError("the model has no byte pieces")
    return Vocabulary(with_beginnings(pieces), tuple(byte_ids), tuple(texts), max(map(len, pieces)),
                      min(score for _, score in pieces.values()) - UNKNOWN_PENALTY,
                      not any(SPACE in piece.lstrip(SPACE) for piece in pieces))


def viterbi(text: str, vocabulary: Vocabulary) -> Iterator[list[int]]:
    """Ids of the best segmentation, in lists that end where all surviving paths agree.

    ``text`` has ``SPACE`` for spaces. Of equally good segmentations, the one whose last piece is
    longest wins.
    """
    starts, longest, size = vocabulary.starts, vocabulary.longest, len(text)
    scores, back = {0: 0.0}, {}
    # For every place reached, the boundary that its path crossed when text was last settled.
    through = {0: 0}
    done = 0
    for start in range(size + 1):
        if start == size or start and start % longest == 0:
            # All ways on lead through the places reached so far. If their paths agree, the text before is settled.
            live = [k for k in scores if k >= start]
            shared = {through[k] for k in live}
            if start == size or len(shared) == 1:
                settled = at = size if start == size else shared.pop()
                ids: list[int] = []
                while at > done:
                    last, piece = back[at]
                    ids.extend((piece,) if piece >= 0 else [vocabulary.byte_ids[b] for b in reversed(text[last].encode())])
                    at = last
                if ids:
                    yield ids[::-1]
                if start == size:
                    return
                done, top = settled, max(scores[k] for k in live)
                scores, through = {k: scores[k] - top for k in live}, {k: k for k in live}
                back = {k: b for k, b in back.items() if k > done}
        here, origin = scores.pop(start), through[start]
        for end in range(start + 1, min(start + longest, size) + 1):
            piece, score = starts.get(text[start:end], NOTHING)
            if piece < 0:
                if end == start + 1:
                    score = vocabulary.unknown
                elif piece == NOTHING[0]:
                    break
                else:
                    continue
            if end not in scores or here + score > scores[end]:
                scores[end], back[end], through[end] = here + score, (start, piece), origin


class Encoder:
    """Turns texts into ids and back. A leading space is added before encoding and dropped after."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self._word = lru_cache(CACHED_WORDS)(self._segment)

    def _segment(self, text: str) -> bytes:
        return b"".join(array("i", part).tobytes() for part in viterbi(text, self.vocabulary))

    def encode(self, text: str) -> np.ndarray:
        parts = []
        # A literal SPACE character is spelled in bytes, so that it isn't taken for a space.
        for k, plain in enumerate((" " + text).split(SPACE)):
            if k:
                parts.append(array("i", [self.vocabulary.byte_ids[b] for b in SPACE.encode()]).tobytes())
            marked = plain.replace(" ", SPACE)
            words = re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", marked) if self.vocabulary.breaks_at_spaces else [marked]
            parts += [self._word(w) if len(w) <= CACHED_LENGTH else self._segment(w) for w in words]
        return np.frombuffer(b"".join(parts), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.vocabulary.texts.__getitem__, ids.tolist())).decode()[1:]


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``ids`` and ``exact``, whether they decode to the text.

    A null text is encoded like an empty one, as a single space piece. Equal texts get equal ids.
    Other columns are ignored. The vocabulary, a few megabytes at most, travels with the tasks.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            ids = [encoder.encode(t) for t in texts]
            exact = [encoder.decode(i) == t for i, t in zip(ids, texts)]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate([np.zeros(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(ends, values), pa.array(exact, pa.bool_())],
                                             names=["id", "ids", "exact"])
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "id long, ids array<int>, exact boolean").withColumnRenamed("id", id_col))


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(``id_col``, ``text``) from ids as ``encode_texts`` makes them. Null ids give a null text."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for batch in batches:
            texts = [None if i is None else encoder.decode(np.array(i, dtype=np.int32)) for i in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["id", "text"])
    return (encoded.select(F.col(id_col).cast("long").alias("id"), F.col(ids_col).alias("ids"))
            .mapInArrow(decode, "id long, text string").withColumnRenamed("id", id_col))
