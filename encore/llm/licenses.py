"""Licence notices in texts: exact phrases, and short notices that may hold a few typing errors.

A notice of which at most ``k`` characters were changed, dropped or added still holds one of ``k + 1``
pieces of it unchanged (pigeonhole principle). So each text is searched for those pieces exactly, and
only the surroundings of a hit are matched with the regex library, which allows up to ``k`` edits. Parts in
square brackets tell a licence from its sisters and allow none. Of notices that overlap, the longest counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence, as words in lower case, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Short notices of common licences, as words in lower case, and their labels. Words in brackets must be exact.
NOTICES = {
    "licensed under the [gnu general] public license": "gpl",
    "[gnu lesser] general public license": "lgpl",
    "[gnu affero] general public license": "agpl",
    "licensed under the apache license version 2 0": "apache",
    "licensed under [cc by ]": "cc-by",
    "licensed under [cc by sa ]": "cc-by-sa",
    "licensed under [cc by nd ]": "cc-by-nd",
    "licensed under [cc by nc ]": "cc-by-nc",
    "licensed under [cc by nc sa ]": "cc-by-nc-sa",
    "licensed under [cc by nc nd ]": "cc-by-nc-nd",
    "creative commons attribution[ ]": "cc-by",
    "creative commons attribution [sharealike ]": "cc-by-sa",
    "creative commons attribution [noderivatives ]": "cc-by-nd",
    "creative commons attribution [noncommercial ]": "cc-by-nc",
    "creative commons attribution [noncommercial sharealike ]": "cc-by-nc-sa",
    "creative commons attribution [noncommercial noderivatives ]": "cc-by-nc-nd",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms with or without modification": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
}
# One edit is allowed for so many characters of a notice.
CHARS_PER_EDIT = 12

# A-Z become a-z; other ASCII characters than letters and digits separate words.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

SCHEMA = ("id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, spans array<struct<label:string,first_word:int,end_word:int,edits:int>>")


def plain_notice(notice: str) -> str:
    return notice.replace("[", "").replace("]", "")


def allowed_edits(notice: str) -> int:
    """Edits allowed outside the exact parts."""
    return len(re.sub(r"\[.*?\]", "", notice)) // CHARS_PER_EDIT


class Matcher(NamedTuple):
    label: str
    length: int
    edits: int
    seeds: list[tuple[int, bytes]]
    pattern: regex.Pattern


@lru_cache(8)
def matchers(notices: tuple[tuple[str, str], ...]) -> list[Matcher]:
    made = []
    for notice, label in notices:
        text, edits = plain_notice(notice).encode(), allowed_edits(notice)
        cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
        seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        # Edits are allowed over all parts together: every loose part may hold them all, and the sum is checked on a match.
        parts = [(k % 2, part.encode()) for k, part in enumerate(re.split(r"[\[\]]", notice)) if part]
        pattern = b"".join(regex.escape(part) if exact else b"(?:%s){e<=%d}" % (regex.escape(part), edits) for exact, part in parts)
        made.append(Matcher(label, len(text), edits, seeds, regex.compile(b"(?b)" + pattern)))
    return made


def _places(text: bytes, phrase: bytes) -> Iterator[int]:
    at = text.find(phrase)
    while at >= 0:
        yield at
        at = text.find(phrase, at + 1)


def near_notices(text: bytes, notices: dict[str, str] = NOTICES) -> list[tuple[str, int, int, int, int]]:
    """(label, start, end, edits, notice length) of each notice found in ``text``, by start; none lies over a longer one."""
    found = []
    for label, length, edits, seeds, pattern in matchers(tuple(notices.items())):
        around = sorted({(at - offset - edits, at - offset + length + edits) for offset, seed in seeds for at in _places(text, seed)})
        end = k = 0
        while k < len(around):
            start, stop = around[k]
            k += 1
            while k < len(around) and around[k][0] <= stop - length:
                stop = max(stop, around[k][1])
                k += 1
            start = max(start, end)
            while match := pattern.search(text, start, stop):
                start = end = max(match.end(), match.start() + 1)
                if sum(match.fuzzy_counts) <= edits:
                    found.append((label, match.start(), match.end(), sum(match.fuzzy_counts), length))
    kept: list[tuple[str, int, int, int, int]] = []
    for one in sorted(found, key=lambda f: (f[1], -f[4], f[3])):
        # Sorted by start, only the last one kept can overlap.
        if not kept or one[1] >= kept[-1][2]:
            kept.append(one)
        elif (one[4], -one[3]) > (kept[-1][4], -kept[-1][3]):
            kept[-1] = one
    return kept


def scan_text(text: str | None, notices: dict[str, str] = NOTICES) -> tuple:
    """The row of ``SCHEMA`` for one text, without the id."""
    words = (text or "").encode().translate(_LOWER).split()
    plain = b" %s " % b" ".join(words)
    places = {label: list(_places(plain, b" %s " % phrase.encode())) for phrase, label in PHRASES.items()}
    starts = sorted(at for found in places.values() for at in found)
    base = {label for label, found in places.items() if found}
    near = near_notices(plain, notices)
    score = 1.0 if base else max((1 - edits / length for *_, edits, length in near), default=0.0)
    spans, at, word = [], 0, 0
    for label, start, end, edits, _ in near:
        # Words before a place: spaces up to it, less the one in front of the text.
        word += plain.count(b" ", at, start + 1)
        at = start + 1
        first = word - 1
        spans.append({"label": label, "first_word": first, "end_word": first + plain[start:end].strip().count(b" ") + 1, "edits": edits})
    return (len(words), len(starts), plain.count(b" ", 0, starts[0]) if starts else None,
            plain.count(b" ", 0, starts[-1]) if starts else None, ",".join(sorted(base)),
            ",".join(sorted(base | {n[0] for n in near})), round(score, 4), spans)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, then the columns of ``SCHEMA``.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover the exact phrases of ``PHRASES``;
    ``labels`` and ``spans`` add notices with errors. ``score`` is 1 for an exact phrase, else the
    likeness of the best notice, else 0. A null or empty text has no words and no places (null).
    Repeated rows are judged one by one, an empty table gives an empty result, and other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [scan_text(t, notices) for t in batch.column(1).to_pylist()]
            columns = [list(c) for c in zip(*rows)] or [[] for _ in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, kind) for c, kind in zip(columns, kinds)]],
                                             names=names)

    span = pa.struct([("label", pa.string()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("edits", pa.int32())])
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
    names = ["id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(scan, SCHEMA)
            .withColumnRenamed("id", id_col))
