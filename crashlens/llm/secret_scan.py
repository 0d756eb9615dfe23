"""Secrets in texts: known forms, and strings too random to be words.

Known forms are matched as patterns. What they miss is found by entropy: within
each run of characters of one class (hexadecimal, Base64), a window slides from
character to character. The counts of the characters inside are kept up to date
by one step up and one down, and so is the Shannon entropy that follows from
them. Where it reaches the threshold of the class, the window is part of a
secret, unless the run is on the allow-list of harmless strings.

All of it is one pass of built-in functions over each row: nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import table_path


@dataclass(frozen=True)
class Form:
    """A known form: ``group`` of each match has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """Runs of ``letters`` whose windows reach ``bits`` of entropy a character."""

    kind: str
    letters: str
    bits: float


ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

#: Passwords and tokens given by name, cloud access keys, long hexadecimal strings.
FORMS = (Form("assign", ASSIGNED, 2, 6), Form("access", "AKIA[A-Z0-9]{16,}"), Form("hex", "[0-9a-f]{24,}"))

DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CLASSES = (
    CharacterClass("random_hex", DIGITS + "abcdefABCDEF", 3.0),
    CharacterClass("random_base64", DIGITS + LOWER + UPPER + "+/_-", 4.0),
)

#: Characters of a window.
WINDOW = 20

#: Runs that look random and are harmless: no digit or no letter, UUIDs, the
#: alphabet or the digits in order, and strings that say they are examples.
ALLOWED = (
    r"^[^0-9]*$",
    r"^[^A-Za-z]*$",
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$",
    r"(?i)abcdefghij|0123456789",
    r"(?i)example|placeholder|dummy",
)

SPAN = "struct<start:bigint,form:int,end:bigint>"

#: Running sums go through blocks of this many values.
_BLOCK = 256

#: n * log2(n) in whole millionths: sums kept up to date do not drift.
_WEIGHTS = [round(n * math.log2(n) * 1e6) if n else 0 for n in range(WINDOW + 1)]


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _places(text: Column, pattern: str) -> Column:
    """``array<struct<start, end>>`` of the matches in a text that has some.

    Built-in functions return matches without places, so lengths of matches and
    of the gaps between them are added up: within blocks, then across them.
    """
    gaps, matches = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.slice(F.zip_with(gaps, matches, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size"))), F.lit(1), F.size(matches))
    blocks = _with(steps, lambda s: F.transform(F.sequence(F.lit(0), F.floor((F.size(s) - 1) / _BLOCK).cast("int")), lambda b: F.slice(s, b * _BLOCK + 1, _BLOCK)))

    def before(blocks: Column) -> Column:
        length = lambda block: F.aggregate(block, F.lit(0).cast("long"), lambda n, s: n + s["gap"] + s["size"])
        return F.aggregate(blocks, F.array(F.lit(0).cast("long")), lambda sums, block: F.concat(sums, F.array(F.element_at(sums, -1) + length(block))))

    def within(block: Column, start: Column) -> Column:
        nothing = F.array().cast("array<struct<start:bigint,end:bigint>>")

        def add(state: Column, step: Column) -> Column:
            first, end = state["at"] + step["gap"], state["at"] + step["gap"] + step["size"]
            return F.struct(end.alias("at"), F.concat(state["out"], F.array(F.struct(first.alias("start"), end.alias("end")))).alias("out"))

        return F.aggregate(F.coalesce(block, F.array().cast("array<struct<gap:int,size:int>>")), F.struct(start.alias("at"), nothing.alias("out")), add, lambda state: state["out"])

    return _with(blocks, lambda b: F.flatten(F.zip_with(b, before(b), within)))


def _no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def _form_spans(text: Column, form: Form, number: int) -> Column:
    words = F.regexp_extract_all(text, F.lit(form.pattern), F.lit(form.group))
    long_enough = F.zip_with(
        _places(text, form.pattern),
        words,
        lambda place, word: F.when(F.length(word) >= form.least, F.struct(place["start"].alias("start"), F.lit(number).alias("form"), place["end"].alias("end"))),
    )
    return F.when(text.rlike(form.pattern), F.filter(long_enough, lambda s: s.isNotNull())).otherwise(_no_spans())


def _random_part(run: Column, letters: str, bits: float) -> Column:
    """``struct<first, last>``: first and last start of a window in ``run`` with
    at least ``bits`` of entropy; nulls if there is none."""
    most = round(WINDOW * (math.log2(WINDOW) - bits) * 1e6)
    weights = F.array(*map(F.lit, _WEIGHTS))
    codes = F.transform(F.split(run, ""), lambda c: F.position(c, F.lit(letters)))
    steps = _with(codes, lambda c: F.arrays_zip(c.alias("new"), F.concat(F.array_repeat(F.lit(0), WINDOW), F.slice(c, F.lit(1), F.size(c) - WINDOW)).alias("old")))

    def move(state: Column, step: Column) -> Column:
        new, old, counts = step["new"], step["old"], state["counts"]
        joined, left = F.get(counts, new - 1), F.coalesce(F.get(counts, old - 1), F.lit(0))
        change = F.get(weights, joined + 1) - F.get(weights, joined) + F.when(left > 0, F.get(weights, left - 1) - F.get(weights, left)).otherwise(0)
        same = new == old
        packed = state["packed"] + F.when(same, 0).otherwise(change)
        recounted = F.transform(counts, lambda n, i: n + (i + 1 == new).cast("int") - (i + 1 == old).cast("int"))
        start = state["start"] + 1
        random = (start >= 0) & (packed <= most)
        return F.struct(
            F.when(same, counts).otherwise(recounted).alias("counts"),
            packed.alias("packed"),
            start.alias("start"),
            F.coalesce(state["first"], F.when(random, start)).alias("first"),
            F.when(random, start).otherwise(state["last"]).alias("last"),
        )

    unknown = F.lit(None).cast("int")
    begin = F.struct(
        F.array_repeat(F.lit(0), len(letters)).alias("counts"), F.lit(0).alias("packed"), F.lit(-WINDOW).alias("start"), unknown.alias("first"), unknown.alias("last")
    )
    return F.aggregate(steps, begin, move, lambda state: F.struct(state["first"].alias("first"), state["last"].alias("last")))


def _random_spans(text: Column, group: CharacterClass, number: int, allowed: Sequence[str]) -> Column:
    pattern = "[" + group.letters.replace("-", "\\-") + "]{%d,}" % WINDOW

    def span(place: Column, run: Column) -> Column:
        harmless = F.lit(False)
        for known in allowed:
            harmless = harmless | run.rlike(known)
        found = lambda part: F.when(
            part["first"].isNotNull(),
            F.struct((place["start"] + part["first"]).alias("start"), F.lit(number).alias("form"), (place["start"] + part["last"] + WINDOW).alias("end")),
        )
        return F.when(~harmless, _with(_random_part(run, group.letters, group.bits), found))

    spans = F.zip_with(_places(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), span)
    return F.when(text.rlike(pattern), F.filter(spans, lambda s: s.isNotNull())).otherwise(_no_spans())


def scan_secrets(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    forms: Sequence[Form] = FORMS,
    classes: Sequence[CharacterClass] = CLASSES,
    allowed: Sequence[str] = ALLOWED,
) -> DataFrame:
    """Each row's id with its secrets: ``known`` and ``random`` spans.

    Both are ``array<struct<start, form, end>>`` in order of start, then form:
    characters from ``start`` up to, not including, ``end``, and the place of the
    form in ``forms`` followed by ``classes``. Matches of one form do not
    overlap; those of different forms may. ``allowed`` silences random spans by
    the run they lie in, never known forms.

    A null or empty text has no spans. Rows may repeat and ids may be null: every
    input row gives one row. Other columns play no part. An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    text = F.col("text")
    known = [_form_spans(text, form, i) for i, form in enumerate(forms)]
    random = [_random_spans(text, group, len(forms) + i, allowed) for i, group in enumerate(classes)]
    return texts.select(
        F.col("id").alias(id_column),
        F.array_sort(F.concat(_no_spans(), *known)).alias("known"),
        F.array_sort(F.concat(_no_spans(), *random)).alias("random"),
    )


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(form.kind) for form in (*FORMS, *CLASSES)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["form"]), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and places of the secrets in all documents."""
    found = scan_secrets(spark.read.parquet(table_path(tables_dir, "documents")))
    number = lambda form: F.size(F.filter(F.col("known")["form"], lambda f: f == FORMS.index(form))).cast("long")
    counts = [number(form).alias(f"n_{form.kind}") for form in FORMS]
    every = F.array_sort(F.concat("known", "random"))
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("known")), 256).alias("base_sha256"), _listed(every).alias("spans"))
