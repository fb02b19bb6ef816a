"""Secrets in texts: known forms, and strings that look random.

Three known forms are found by pattern: assignments to names like ``password``
or ``api_key``, cloud access keys and long hexadecimal strings.  Further
candidates are long unbroken strings.  A window of
``WINDOW`` characters slides over each; its Shannon entropy is kept current by
the counts of the character that enters and the one that leaves.  A candidate
whose largest entropy reaches the limit of its character class is reported,
unless a known form covers it or the allow-list names its form.

Everything here is Spark SQL expressions; texts never leave the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "entropy"]

WINDOW = 20

#: Least entropy in bits a character, for each class of strings; the first class that fits counts.  Of random strings
#: of a class's alphabet, 999 in 1,000 reach it within one window.
CLASSES = [(r"^[0-9A-Fa-f-]+$", 2.65), (r"^([a-z0-9]+|[A-Z0-9]+)$", 3.2), (r"^[A-Za-z0-9]+$", 3.45), (r"^.*$", 3.5)]

#: Words, also joined to names and paths, and short numbers that stand alone or end a word.
_WORDS = (r"^[/+_-]*+(?:(?:[A-Z]?[a-z]{2,}+|(?:As|At|By|Id|In|Is|No|Of|On|Or|To|Up)(?![a-z])|[A-Z]{2,}+"
          r"|[A-Za-z](?![A-Za-z0-9])|[0-9]{1,4}+(?![A-Za-z0-9]))[/+_-]*+)+$")

#: Forms that are no secrets: plain numbers, UUIDs, dates with times, paths of words, and placeholders.
ALLOWED = [r"^[0-9_/+-]+$", r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T",
           _WORDS, r"(?i)example|placeholder|x{6}|your[_-]"]

_SPAN = "array<struct<start:int,kind:int,stop:int>>"


def _matches(text: Column, pattern: str, kind: int, group: int = 0, least: int = 0) -> Column:
    """Spans of the pattern's matches from left to right; of ``least`` characters in ``group``."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPAN).alias("found"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + F.char_length(match["gap"])
        stop = begin + F.char_length(match["whole"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"))
        found = F.when(F.char_length(match["part"]) >= least, F.array_append(state["found"], span)).otherwise(
            state["found"])
        return F.struct(stop.alias("at"), found.alias("found"))

    each = F.arrays_zip(whole.alias("whole"), part.alias("part"), F.slice(gaps, F.lit(1), F.size(whole)).alias("gap"))
    return F.when(text.rlike(pattern), F.aggregate(each, start, add, lambda s: s["found"])).otherwise(
        F.array().cast(_SPAN))


def largest_entropy(string: Column, window: int = WINDOW) -> Column:
    """The largest Shannon entropy, in bits a character, of any ``window`` characters of an ASCII string."""
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(window + 1)))
    letters = F.split(string, "")
    start = F.struct(F.lit(0.0).alias("total"), F.lit(0.0).alias("best"))

    def count(letter: Column, first: Column, length: Column) -> Column:
        return F.size(F.filter(F.slice(letters, first, length), lambda x: x == letter))

    def change(letter: Column, first: Column, length: Column, by: int) -> Column:
        held = count(letter, first, length)
        return F.element_at(terms, held + 1 + by) - F.element_at(terms, held + 1)

    def step(state: Column, i: Column) -> Column:
        leaving = F.when(i > window, change(F.element_at(letters, F.greatest(i - window, F.lit(1))),
                                            F.greatest(i - window, F.lit(1)), F.lit(window), -1)).otherwise(0.0)
        entering = change(F.element_at(letters, i), F.greatest(i - window + 1, F.lit(1)),
                          F.least(i - 1, F.lit(window - 1)), 1)
        total = state["total"] + leaving + entering
        entropy = F.when(i >= window, F.lit(math.log2(window)) - total / window).otherwise(0.0)
        return F.struct(total.alias("total"), F.greatest(state["best"], entropy).alias("best"))

    return F.aggregate(F.sequence(F.lit(1), F.char_length(string)), start, step, lambda s: s["best"])


def _looks_random(string: Column) -> Column:
    limit = F.lit(None).cast("double")
    for form, least in reversed(CLASSES):
        limit = F.when(string.rlike(form), F.lit(least)).otherwise(limit)
    allowed = F.lit(False)
    for form in ALLOWED:
        allowed = allowed | string.rlike(form)
    return F.when(allowed, F.lit(False)).otherwise(largest_entropy(string) >= limit)


def find_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``secret_spans`` (start, kind, stop), in code points from 0.

    ``base_spans`` are the known forms, ``secret_spans`` all findings; both are
    ordered by start and kind (an index into ``KINDS``).  A random string counts
    unless known forms cover all of it.  A null or empty text has none.
    Columns of ``docs`` with these two names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.array_sort(F.concat(_matches(text, ASSIGNMENT, 0, 2, 12), _matches(text, ACCESS_KEY, 1),
                                 _matches(text, HEXADECIMAL, 2)))

    def covered(span: Column) -> Column:
        upto = F.aggregate(F.col("base_spans"), span["start"], lambda at, known: F.when(
            known["start"] <= at, F.greatest(at, known["stop"])).otherwise(at))
        return upto >= span["stop"]

    added = F.filter(_matches(text, CANDIDATE, 3), lambda s: ~covered(s) & _looks_random(
        F.substring(text, s["start"] + 1, s["stop"] - s["start"])))
    return (docs.withColumn("base_spans", base)
            .withColumn("secret_spans", F.array_sort(F.concat(F.col("base_spans"), added))))


def listed(spans: str) -> Column:
    """The spans as ``kind:start:stop``, joined by commas."""
    names = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["stop"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """doc_id, findings of each known form, a digest of these spans, and all spans of every document."""
    found = find_secrets(docs.select("doc_id", "text"))
    kinds = F.transform("base_spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(3)]
    return found.select("doc_id", *counts, F.sha2(listed("base_spans"), 256).alias("base_sha256"),
                        listed("secret_spans").alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with each finding, or run of overlapping ones, replaced by ``mark``; all other columns stay."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        out = F.when((span["start"] >= state["at"]) & ((state["at"] == 0) | (span["start"] > state["at"])),
                     F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["stop"]).alias("at"), out.alias("out"))

    clean = F.aggregate("secret_spans", start, cut, lambda s: F.concat(
        s["out"], F.substring("text", s["at"] + 1, F.char_length("text"))))
    clean = F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text"))
    found = find_secrets(docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text")))
    return found.select(*(clean.alias(c) if c == text_col else F.col("row")[c].alias(c) for c in docs.columns))
