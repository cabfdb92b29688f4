"""Benchmark items in texts, found by edit distance over words.

An item counts as found where a passage of a text differs from it in at most a fifth of its words.

* Texts are cut into item-sized windows at every word. A window can only match if it shares a run of
  words with some item: ``k`` edits break an item into at most ``k + 1`` unchanged runs, so one of them
  has a known least length. Windows without such a run, or with too few words of any item, are skipped,
  which loses nothing.
* The CGK embedding walks over a window and, at each step, writes the current word and then moves on or
  stays, as a random bit for that step and word says. Two windows a few edits apart fall into step again
  after each edit, so a small edit distance becomes a small Hamming distance.
* Under Hamming distance, a few sampled places of the embedding serve as a hash key. The walk and the
  sampling are repeated until a match is found with the wanted probability.
* Every candidate is verified by its exact edit distance.

Items too short for an edit (four words at most) are looked up as they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SIMILARITY = 0.8
LEAST_WORDS = 5  # items with fewer words allow no edits
SAMPLED = 3  # places of the embedding in a key
WALKS, KEYS_PER_WALK = 6, 6
# Items matched in one pass over the texts; further items take further passes.
ITEMS_PER_PASS = 20_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def edits_allowed(n_words: int) -> int:
    return math.floor((1 - SIMILARITY) * n_words + 1e-9)


def shared_run(n_words: int) -> int:
    """Words in a row that a text must share with an item of ``n_words`` words to match it."""
    k = edits_allowed(n_words)
    return max(1, -(-(n_words - k) // (k + 1)))


def best_edits(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least edit distance of ``item`` to any part of each row of ``passages``, and where that part ends."""
    steps = np.arange(passages.shape[1] + 1)
    row = np.zeros((len(passages), passages.shape[1] + 1), dtype=np.int64)
    for word in item:
        new = row + 1
        new[:, 1:] = np.minimum(new[:, 1:], row[:, :-1] + (passages != word))
        row = np.minimum.accumulate(new - steps, axis=1) + steps
    end = row.argmin(1)
    return row[np.arange(len(row)), end], end


class ItemIndex:
    """Items as word numbers, with the keys of their embeddings."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        split = [(item, words_of(text)) for item, text in items]
        split = [(item, words) for item, words in split if words]
        self.numbers = {w: k for k, w in enumerate(sorted({w for _, words in split for w in words}), 1)}
        self.ids = [item for item, _ in split]
        self.items = [np.array([self.numbers[w] for w in words], dtype=np.uint64) for _, words in split]
        # Items of similar length share a window size, that of the shortest of them.
        sizes: dict[int, list[int]] = {}
        self.short: dict[int, dict[int, list[int]]] = {}
        for k in sorted(range(len(split)), key=lambda k: len(self.items[k])):
            if (n := len(self.items[k])) < LEAST_WORDS:
                self.short.setdefault(n, {}).setdefault(int(self.run_keys(self.items[k], n)[0]), []).append(k)
                continue
            size = next((s for s in sizes if len(self.items[k]) <= 1.25 * s), len(self.items[k]))
            sizes.setdefault(size, []).append(k)
        self.classes = []
        for size, members in sizes.items():
            longest = max(len(self.items[k]) for k in members)
            padded = np.zeros((len(members), longest), dtype=np.uint64)
            for row, k in zip(padded, members):
                row[:len(self.items[k])] = self.items[k]
            keys = self.embedding_keys(padded, size)
            order = np.argsort(keys, axis=1)
            run = min(shared_run(len(self.items[k])) for k in members)
            runs = np.unique(np.concatenate([self.run_keys(self.items[k], run) for k in members]))
            self.classes.append((size, longest, run, runs, np.take_along_axis(keys, order, 1), np.array(members)[order]))

    @staticmethod
    def run_keys(words: np.ndarray, run: int) -> np.ndarray:
        """A number for each run of ``run`` words; 0 where a word is in no item."""
        n = max(0, len(words) - run + 1)
        keys, known = np.zeros(n, dtype=np.uint64), np.ones(n, dtype=bool)
        for k in range(run):
            keys = _mix(keys + words[k:k + n] + np.uint64(1))
            known &= words[k:k + n] > 0
        return np.where(known, keys, np.uint64(0))

    @staticmethod
    def embedding_keys(windows: np.ndarray, size: int) -> np.ndarray:
        """Hash keys of CGK embeddings, one row per repetition and one column per window."""
        keys = []
        for walk in range(WALKS):
            rng = np.random.default_rng([walk, size])
            # While the walk is at most this long, it is inside most windows of the size.
            places = [np.sort(rng.choice(int(1.6 * size), SAMPLED, replace=False)) for _ in range(KEYS_PER_WALK)]
            made = np.zeros((KEYS_PER_WALK, len(windows)), dtype=np.uint64)
            at, rows = np.zeros(len(windows), dtype=np.int64), np.arange(len(windows))
            for step in range(max(p[-1] for p in places) + 1):
                word = np.where(at < windows.shape[1], windows[rows, np.minimum(at, windows.shape[1] - 1)], np.uint64(0))
                for k, chosen in enumerate(places):
                    if step in chosen:
                        made[k] = _mix(made[k] + word + np.uint64(k + 1))
                at += (_mix(word * np.uint64(2654435761) + np.uint64(step + 1009 * walk)) >> np.uint64(40) & np.uint64(1)).astype(np.int64)
            keys.append(made)
        return np.concatenate(keys)

    def matches(self, words: np.ndarray, doc_of: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(document, item, edits, place after the last word) for texts laid end to end.

        ``doc_of`` numbers each word's text.
        """
        known_words = np.concatenate(([0], np.cumsum(words > 0)))
        run_keys = {run: self.run_keys(words, run) for run in {c[2] for c in self.classes} | set(self.short)}
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for n, items in self.short.items():
            hits = np.flatnonzero(np.isin(run_keys[n], np.array(list(items), dtype=np.uint64)))
            hits = hits[doc_of[hits] == doc_of[hits + n - 1]]
            # The first place of each key in each text.
            pairs, first = np.unique(np.stack([doc_of[hits].astype(np.uint64), run_keys[n][hits]]), axis=1, return_index=True)
            for doc, key, at in zip(*pairs.tolist(), hits[first].tolist()):
                for k in items[key]:
                    if np.array_equal(self.items[k], words[at:at + n]):
                        best[doc, k] = 0, at + n
        for size, longest, run, runs, keys, members in self.classes:
            hits = np.flatnonzero(run_keys[run])
            hits = hits[np.isin(run_keys[run][hits], runs)]
            # A match that holds a hit starts at most an item and its edits before it.
            reach = longest + edits_allowed(longest)
            marks = np.zeros(len(words) + 1, dtype=np.int32)
            np.add.at(marks, np.maximum(hits - reach, 0), 1)
            np.add.at(marks, hits + 1, -1)
            starts = np.flatnonzero(np.cumsum(marks[:-1]))
            # All but the edited words of a match are words of an item.
            inside = known_words[np.minimum(starts + reach, len(words))] - known_words[starts]
            starts = starts[inside >= size - edits_allowed(size)]
            for part in np.array_split(starts, len(starts) // 50_000 + 1):
                cells = part[:, None] + np.arange(longest)
                inside = np.minimum(cells, len(words) - 1)
                windows = np.where((cells < len(words)) & (doc_of[inside] == doc_of[part][:, None]), words[inside], np.uint64(0))
                pairs = []
                for known, owners, asked in zip(keys, members, self.embedding_keys(windows, size)):
                    low, high = np.searchsorted(known, asked), np.searchsorted(known, asked, "right")
                    while (more := np.flatnonzero(low < high)).size:
                        pairs.append(np.stack([owners[low[more]], part[more]]))
                        low[more] += 1
                if pairs:
                    self._verify(np.unique(np.concatenate(pairs, axis=1), axis=1), words, doc_of, best)
        return [(doc, item, edits, end) for (doc, item), (edits, end) in best.items()]

    def _verify(self, pairs: np.ndarray, words: np.ndarray, doc_of: np.ndarray, best: dict) -> None:
        for k in np.unique(pairs[0]):
            item, starts = self.items[k], pairs[1][pairs[0] == k]
            slack = edits_allowed(len(item))
            # Neighbouring windows see the same passage; one in every few of them covers it.
            starts = starts[np.concatenate(([True], np.diff(starts // (slack + 1)) > 0))]
            cells = starts[:, None] + np.arange(-slack - 1, len(item) + 2 * slack + 1)
            inside = np.clip(cells, 0, len(words) - 1)
            same = (cells == inside) & (doc_of[inside] == doc_of[starts][:, None])
            edits, end = best_edits(item, np.where(same, words[inside], np.uint64(0)))
            for row in np.flatnonzero(edits <= slack):
                key = int(doc_of[starts[row]]), int(k)
                found = int(edits[row]), int(cells[row, 0] + end[row])
                best[key] = min(best.get(key, found), found)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(``id_col``, ``item_id``, ``edits``, ``end_word``) of each benchmark item that a text holds.

    ``benchmark`` has ``item_id`` and ``text``. Words are lower-cased (A-Z) and split at white space.
    ``edits`` is the least number of word edits, and ``end_word`` the place after the passage's last
    word. Items of fewer than five words must occur exactly. Items without words and null texts match
    nothing. Copies of an item are found under each id, and repeated rows of ``docs`` each give their
    own rows. Empty tables give an empty result, and other columns are ignored. Items are read in blocks of ``ITEMS_PER_PASS``, so that what
    travels with the tasks stays small; each block takes a pass over the texts.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("text is not null")
    items, found, last = benchmark.where("text is not null").select("item_id", "text").distinct(), None, None
    while True:
        block = items if last is None else items.where(F.struct("item_id", "text") > F.struct(*map(F.lit, last)))
        rows = [tuple(r) for r in block.orderBy("item_id", "text").limit(ITEMS_PER_PASS).collect()]
        if found is None or rows:
            part = texts.mapInArrow(_search(ItemIndex(rows)), "id long, item_id long, edits int, end_word int")
            found = part if found is None else found.union(part)
        if len(rows) < ITEMS_PER_PASS:
            return found.withColumnRenamed("id", id_col)
        last = rows[-1]


def _search(index: ItemIndex):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = index.numbers.get
        for batch in batches:
            ids, counts, words = batch.column(0).to_pylist(), [], []
            for text in batch.column(1).to_pylist():
                split = words_of(text)
                counts.append(len(split))
                words.extend([number(w, 0) for w in split])
            first = np.cumsum([0, *counts])
            found = index.matches(np.array(words, dtype=np.uint64), np.repeat(np.arange(len(counts)), counts)) if words else []
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[d] for d, *_ in found], pa.int64()), pa.array([index.ids[k] for _, k, *_ in found], pa.int64()),
                pa.array([e for *_, e, _ in found], pa.int32()), pa.array([int(end - first[d]) for d, _, _, end in found], pa.int32())],
                names=["id", "item_id", "edits", "end_word"])
    return search


def without_benchmark(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", least_words: int = LEAST_WORDS,
                      **options) -> DataFrame:
    """The rows of ``docs`` whose texts hold no benchmark item of ``least_words`` words or more.

    Shorter ones, such as a one-word answer, also stand in texts that never saw the benchmark.
    """
    benchmark = benchmark.where(F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))) >= least_words)
    found = find_benchmark_items(docs, benchmark, id_col, **options).select(id_col).distinct()
    return docs.join(found, id_col, "left_anti").select(docs.columns)
