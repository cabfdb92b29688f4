"""Language identification by unigram models over the pieces of a fixed vocabulary.

Each language gives every piece a probability. A word can be cut into pieces in many ways; its probability
is the sum over all of them, which the forward algorithm adds up from left to right. The probabilities come
from expectation maximization: each pass counts a piece as often as it is expected to occur when all
ways of cutting a word are weighed by their present probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.groups import text_slices
from encore.llm.pieces import SPACE, Vocabulary
from encore.llm.storage import stored

UNDETERMINED = "und"
# A word is a stretch of letters with their marks. Longer stretches are cut into words of this length, whose
# probabilities stay within double precision as no piece is less likely than LEAST.
LONGEST_WORD, LEAST = 31, 1e-9
WORDS = regex.compile(rf"\p{{L}}[\p{{L}}\p{{M}}]{{0,{LONGEST_WORD - 1}}}")
# What every piece is counted for beside its occurrences.
EXTRA = 0.1
CHARACTER_BITS = 21


class Trie(NamedTuple):
    """Pieces by their letters: ``steps`` (node and letter) lead to ``nodes``, which end a piece or none (-1)."""

    steps: np.ndarray
    nodes: np.ndarray
    pieces: np.ndarray
    size: int  # number of pieces; also stands for letters without a piece


class Model(NamedTuple):
    languages: tuple[str, ...]
    likely: np.ndarray  # probability of each piece (row) in each language


def piece_trie(vocabulary: Vocabulary) -> Trie:
    node = {start: k for k, start in enumerate(sorted(vocabulary.starts), 1)} | {"": 0}
    steps = sorted((node[start[:-1]] << CHARACTER_BITS | ord(start[-1]), node[start]) for start in vocabulary.starts)
    pieces = np.full(len(node), -1, dtype=np.int32)
    for start, (piece, _) in vocabulary.starts.items():
        pieces[node[start]] = max(piece, -1)
    keys, nodes = np.array(steps, dtype=np.int64).reshape(-1, 2).T
    return Trie(keys, nodes, pieces, len(vocabulary.texts))


def words_of(text: str | None) -> list[str]:
    return WORDS.findall(text.lower()) if text else []


def arcs(words: list[str], trie: Trie) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
    """Lengths of the marked words and, by start and end, the words that have a piece there, and which."""
    marked = [SPACE + w for w in words]
    lengths = np.fromiter(map(len, marked), dtype=np.int64, count=len(marked))
    letters = np.zeros((len(marked), int(lengths.max(initial=0)) + 1), dtype=np.int64)
    letters[np.arange(letters.shape[1]) < lengths[:, None]] = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32)
    found = []
    for start in range(letters.shape[1] - 1):
        rows = np.flatnonzero(lengths > start)
        node = np.zeros(len(rows), dtype=np.int64)
        for end in range(start + 1, letters.shape[1]):
            step = node << CHARACTER_BITS | letters[rows, end - 1]
            at = np.minimum(np.searchsorted(trie.steps, step), len(trie.steps) - 1)
            on = trie.steps[at] == step
            piece = np.where(on, trie.pieces[trie.nodes[at]], -1)
            if end == start + 1:  # a letter is a piece in any case
                found.append((start, end, rows, np.where(piece < 0, trie.size, piece)))
            elif (piece >= 0).any():
                found.append((start, end, rows[piece >= 0], piece[piece >= 0]))
            rows, node = rows[on], trie.nodes[at[on]]
            if not len(rows):
                break
    return lengths, found


def forward(lengths: np.ndarray, found: list, likely: np.ndarray) -> np.ndarray:
    """Probability of the words' beginnings: [end, word, language], summed over all ways to cut them."""
    total = np.zeros((int(lengths.max(initial=0)) + 1, len(lengths), likely.shape[1]))
    total[0] = 1.0
    for start, end, rows, piece in found:
        total[end, rows] += total[start, rows] * likely[piece]
    return total


def expected_pieces(words: list[str], counts: np.ndarray, trie: Trie, likely: np.ndarray) -> np.ndarray:
    """How often each piece is expected in ``words``, given one language's probabilities."""
    lengths, found = arcs(words, trie)
    ahead = forward(lengths, found, likely[:, None])[:, :, 0]
    behind = np.zeros_like(ahead)
    every = np.arange(len(lengths))
    behind[lengths, every] = counts / ahead[lengths, every]
    expected = np.zeros(len(likely))
    for start, end, rows, piece in reversed(found):
        onward = likely[piece] * behind[end, rows]
        behind[start, rows] += onward
        expected += np.bincount(piece, ahead[start, rows] * onward, minlength=len(likely))
    return expected


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chain.from_iterable(text_slices(b, 1) for b in batches):
        rows = pd.DataFrame({"lang": batch.column(0).to_pylist(), "word": [words_of(t) for t in batch.column(1).to_pylist()]})
        counts = rows.explode("word").dropna().value_counts(sort=False).reset_index(name="n")
        yield pa.RecordBatch.from_arrays([pa.array(counts["lang"], pa.string()), pa.array(counts["word"], pa.string()),
                                          pa.array(counts["n"], pa.int64())], names=["lang", "word", "n"])


def learn_languages(labelled: DataFrame, trie: Trie, passes: int = 3, sample_rows: int = 10_000,
                    lang_col: str = "lang", text_col: str = "text") -> Model:
    """Fit the piece probabilities of every language in ``lang_col``.

    About ``sample_rows`` texts of each language are used, chosen by the hash of the text, and all of a
    language with fewer. Rows with a null label or text teach nothing; a language whose texts have no
    words isn't learned. Repeated rows count as often as they occur, and other columns are ignored. An
    empty table gives a model without languages. One number per piece and language reaches the driver.
    """
    rows = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    rates = {r.lang: min(1.0, sample_rows / r.n) for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not rates:
        return Model((), np.zeros((trie.size + 1, 0)))
    rate = F.create_map(*chain.from_iterable((F.lit(lang), F.lit(r)) for lang, r in rates.items()))[F.col("lang")]
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < rate * (1 << 20))
    words = stored(sample.mapInArrow(_count_words, "lang string, word string, n long")
                   .groupBy("lang", "word").agg(F.sum("n").alias("n")), "words")
    languages = tuple(r.lang for r in words.select("lang").distinct().orderBy("lang").collect())
    number = {lang: k for k, lang in enumerate(languages)}
    likely = np.full((trie.size + 1, len(languages)), 1 / (trie.size + 1))

    for _ in range(passes):
        def expect(batches: Iterator[pa.RecordBatch], likely: np.ndarray = likely) -> Iterator[pa.RecordBatch]:
            total = np.zeros_like(likely)
            for batch in batches:
                for lang, part in batch.to_pandas().groupby("lang"):
                    total[:, number[lang]] += expected_pieces(part["word"].tolist(), part["n"].to_numpy(), trie, likely[:, number[lang]])
            piece, lang = np.nonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(piece.astype(np.int32)), pa.array(lang.astype(np.int32)), pa.array(total[piece, lang])],
                                             names=["piece", "lang", "n"])

        counts = np.full_like(likely, EXTRA)
        expected = words.mapInArrow(expect, "piece int, lang int, n double").groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas()
        counts[expected["piece"], expected["lang"]] += expected["n"]
        likely = np.maximum(counts / counts.sum(axis=0), LEAST)
    return Model(languages, likely)


def identify_languages(docs: DataFrame, model: Model, trie: Trie, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``lang_pred`` and ``score``.

    ``lang_pred`` is the language in which the text's words are most likely, the first in alphabetical order
    on ties; ``score`` is its share of the sum over all languages, which were equally likely beforehand. A
    text without letters, a null text, or a model without languages gives 'und' and 0. Whole texts are
    scored. Repeated ids are judged row by row, an empty table gives an empty result, and other columns
    are ignored.
    """
    names = np.array([*model.languages, UNDETERMINED], dtype=object)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(text_slices(b, 1) for b in batches):
            texts = [words_of(t) for t in batch.column(1).to_pylist()]
            sizes = [len(t) for t in texts]
            code, distinct = pd.factorize(np.array(list(chain.from_iterable(texts)), dtype=object))
            best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
            if len(distinct) and model.languages:
                lengths, found = arcs(distinct.tolist(), trie)
                logs = np.log(forward(lengths, found, model.likely)[lengths, np.arange(len(lengths))])
                owner = np.repeat(np.arange(len(texts)), sizes)
                total = np.stack([np.bincount(owner, column[code], minlength=len(texts)) for column in logs.T], axis=1)
                told = np.array(sizes) > 0
                best[told] = total.argmax(axis=1)[told]
                score[told] = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)[told]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names[best], pa.string()), pa.array(score)],
                                             names=["id", "lang_pred", "score"])

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(identify, "id long, lang_pred string, score double").withColumnRenamed("id", id_col))
