"""Personal data in texts: patterns propose spans, checksums confirm them, context sets the score.

Everything is Spark SQL. A pattern's matches come from ``regexp_extract_all`` and the text between
them from ``split``; adding up their lengths gives each match's place, in one pass over the two
arrays. Patterns use possessive quantifiers and look behind only at the start of a run, so that a
very long run of digits or letters takes linear time.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 40
CHUNK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_ip(value: Column) -> Column:
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|(?<=0))(?:\.|$)){4}$")


def luhn(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check: every second digit from the right doubled,
    the digit sum divisible by ten."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 0, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _valid_card(value: Column) -> Column:
    digits = _digits(value)
    return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)


def _valid_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


def mod97(value: Column) -> Column:
    """Whether an account number passes the ISO 7064 check: country and check digits moved to the
    end, letters read as 10 to 35, the remainder by 97 is 1."""
    plain = F.regexp_replace(value, " ", "")
    moved = F.split(F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.substring(plain, 1, 4)), "")
    def add(rest: Column, c: Column) -> Column:
        code = F.ascii(c)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97)
    return F.aggregate(F.filter(moved, lambda c: c != ""), F.lit(0), add) == 1


class Kind(NamedTuple):
    """A kind of personal data. Spans whose score, after context, is below ``least`` are dropped."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    near: str
    least: float = 0.0


# Base kinds come first and never depend on context; the last two are kept on checksum or context.
KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda v: F.lit(True), 0.8, "mail|contact|write|correo|courriel"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _valid_ip, 0.5, r"\bip\b|server|host|address|client"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _valid_card, 0.7, "card|visa|credit|debit|payment|karte|tarjeta|carte"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _valid_phone, 0.6, r"phone|call|\btel|fax|mobile|telefon|móvil"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
         mod97, 0.8, r"iban|account|bank|konto|cuenta|compte", 0.5),
    Kind("local_phone", r"(?<![0-9+])(?<![0-9][ .)-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
         lambda v: F.lit(True), 0.3, r"phone|call|\btel|fax|mobile|telefon|móvil", 0.5),
)
BASE_KINDS = ("email", "ip", "card", "phone")
# Words that make a number less likely to be personal data.
AGAINST = r"\border\b|invoice|version|serial|isbn|example|part no"

_SPANS = "array<struct<start:int,end:int,value:string,context:string>>"


def _located(found: Column, gaps: Column) -> Column:
    """Places of the matches ``found``, with the text around each; ``gaps`` are the texts between them.

    Places are added up within chunks of matches first and then over the chunks, as appending to one
    long array again and again would take quadratic time.
    """
    def add(state: Column, k: Column) -> Column:
        gap, value, after = F.element_at(gaps, k), F.element_at(found, k), F.element_at(gaps, k + 1)
        start = state["at"] + F.length(gap)
        end = start + F.length(value)
        context = F.concat(F.right(gap, F.lit(CONTEXT_CHARS)), F.lit(" "), F.left(after, F.lit(CONTEXT_CHARS)))
        span = F.struct(start.alias("start"), end.alias("end"), value.alias("value"), context.alias("context"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def chunk(first: Column) -> Column:
        members = F.sequence(first, F.least(first + CHUNK - 1, F.size(found)))
        return F.aggregate(members, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans")), add)

    def shift(state: Column, part: Column) -> Column:
        moved = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["value"], s["context"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["parts"], F.array(moved)).alias("parts"))

    chunks = F.transform(F.sequence(F.lit(1), F.size(found), F.lit(CHUNK)), chunk)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("parts"))
    return F.aggregate(chunks, start, shift, lambda state: F.flatten(state["parts"]))


def _scored(kind: Kind, spans: Column) -> Column:
    def score(span: Column) -> Column:
        near = span["context"].rlike(f"(?i){kind.near}").cast("int") - span["context"].rlike(f"(?i){AGAINST}").cast("int")
        return F.struct(F.lit(kind.name).alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        F.round(F.lit(kind.score) + near * 0.2, 2).alias("score"))
    scored = F.transform(F.filter(spans, lambda s: kind.valid(s["value"])), score)
    return F.filter(scored, lambda s: s["score"] >= kind.least) if kind.least else scored


def find_personal_data(docs: DataFrame, text_col: str = "text", spans_col: str = "spans") -> DataFrame:
    """``docs`` with ``spans_col``: array of (kind, start, end, score), by kind in the order of
    ``KINDS``, then by place. Places count code points, and the end is exclusive.

    Within a kind, matches are leftmost and don't overlap, and one that fails its check is dropped
    without another try; spans of different kinds may overlap. A null or empty text has no spans.
    Equal rows get equal spans. All columns of ``docs`` stay; a column already named ``spans_col``
    is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = {k: f"_{spans_col}_found_{k.name}" for k in KINDS}
    gaps = {k: f"_{spans_col}_gaps_{k.name}" for k in KINDS}
    # Columns of their own, so that no match is searched for twice.
    matched = (docs.withColumns({found[k]: F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)) for k in KINDS})
               .withColumns({gaps[k]: F.when(F.size(found[k]) > 0, F.split(text, k.pattern, -1)) for k in KINDS}))
    empty = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    spans = F.concat(*[F.when(F.size(found[k]) > 0, _scored(k, _located(F.col(found[k]), F.col(gaps[k])))).otherwise(empty)
                       for k in KINDS])
    return matched.withColumn(spans_col, spans).drop(*found.values(), *gaps.values())


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in angle brackets; overlapping spans become one,
    named by the one that starts first (the longer of two).

    A null text stays null.
    """
    in_order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], -s["end"], s["end"], s["kind"])))

    def add(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        masked = F.concat(state["done"], F.left(state["rest"], span["start"] - state["at"]), F.lit("<"), span["kind"], F.lit(">"))
        cut = F.greatest(span["end"] - state["at"], F.lit(0))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, masked).otherwise(state["done"]).alias("done"),
                        F.substring(state["rest"], cut + 1, F.length(text)).alias("rest"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"), text.alias("rest"))
    masked = F.aggregate(in_order, start, add, lambda s: F.concat(s["done"], s["rest"]))
    return F.when(F.size(spans) > 0, masked).otherwise(text)
