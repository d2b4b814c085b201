"""Personal data by bootstrapped contextual extraction.

Fixed patterns find emails, IP addresses, payment cards and phone numbers.
They are seeds: the words just before them ("phone", "write to") become
candidate patterns, and other numbers, also in groups with blanks between them,
and tokens with digits or an @ after the same words become candidate instances. Patterns and instances form a graph on which
trust spreads from the seeds: a pattern is as good as its instances, an
instance as good as its patterns. What follows trusted patterns is reported
besides the seeds.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import stored
from ledgerloom.llm.words import documents

KINDS = ("email", "ip", "card", "phone")

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"  # characters before the @
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")  # reads each run of digits once
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token that could be an identifier: it has an @ or at least five digits.
CANDIDATE = re.compile(r"[^\s@]++@\S+|[^\s0-9@]*+(?:[0-9][^\s0-9@]*+){5,}")
#: Groups of digits joined by single blanks, brackets, dots or hyphens, as in (555) 010-7777.
GROUPS = re.compile(r"(?<!\S)[+(]{0,2}[0-9]++(?:\)?+[ .-]?+\(?+[0-9]++(?![\w@/%]|,[0-9]))++")
GROUPED = range(5, 35)  # digits of one identifier in groups; the longest account numbers have 34
DIGIT = re.compile("[0-9]")
CUE = re.compile(r"(\S{1,40})\s{1,3}$")

TRUSTED = 0.7  # of a pattern or an instance: it counts as personal data
ROUNDS = 3
SMOOTHING = 3  # instances of trust 0 that every pattern starts with


def luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    begin, at = 0, text.find("@")
    while at >= 0:
        start = begin + len(text[begin:at].rstrip(LOCAL))
        found = DOMAIN.match(text, at) if start < at else None
        if found:
            yield start, found.end()
        begin = found.end() if found else at + 1
        at = text.find("@", begin)


def seeds(text: str) -> list[tuple[int, int, int]]:
    """Kind (its place in KINDS), start and end of all that the fixed patterns find, by kind and start."""
    out = [(0, *span) for span in emails(text)]
    if DIGIT.search(text):
        fits = lambda part: len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
        out += [(1, *m.span()) for m in ADDRESS.finditer(text) if m[1] and all(map(fits, m[0].split(".")))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                out.append((2, *m.span()))
        out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(DIGIT.findall(m[0])) <= 15]
    return out


def cue(text: str, start: int) -> str:
    """The word before a place, in lower case; empty if there is none."""
    found = CUE.search(text, max(0, start - 44), start)
    return found[1].lower() if found else ""


def candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Start and end of all that could be an identifier outside the places taken: numbers with blanks inside, then single tokens."""
    if "@" not in text and not DIGIT.search(text):
        return []
    used = bytearray(len(text))
    for start, end in taken:
        used[start:end] = b"x" * (end - start)
    free = lambda m: used.find(b"x", *m.span()) < 0
    out = [m.span() for m in GROUPS.finditer(text) if " " in m[0] and len(DIGIT.findall(m[0])) in GROUPED and free(m)]
    for start, end in out:
        used[start:end] = b"x" * (end - start)
    return sorted(out + [m.span() for m in CANDIDATE.finditer(text) if free(m)])


def find(text: str | None) -> tuple[list, list, list, list, list, list, list]:
    """Seeds as kinds, starts, ends and cues; other candidates as starts, ends and cues."""
    found = seeds(text) if text else []
    others = candidates(text, [(start, end) for _, start, end in found]) if text else []
    return ([x[0] for x in found], [x[1] for x in found], [x[2] for x in found], [cue(text, x[1]) for x in found],
            [a for a, _ in others], [b for _, b in others], [cue(text, a) for a, _ in others])


def trusted_cues(instances: DataFrame) -> DataFrame:
    """kind and cue of the patterns to trust, from instances: kind (null: not a seed), cue and value (a hash of the text found).

    Each round scores every pattern by the mean trust of its different
    instances, with some of trust 0 added, then every instance by its best
    pattern. Both tables are summed before they are joined, so a very
    frequent cue is one row.
    """
    edges = stored(instances.where("cue <> ''").groupBy("cue", "value").agg(F.max("kind").alias("kind")))
    cues = stored(edges.groupBy("cue").agg(F.count("*").alias("n"), F.collect_set("kind").alias("kinds")).select("cue", "n", F.explode("kinds").alias("of")))
    sure = stored(edges.where("kind is not null").select("value", F.col("kind").alias("of"), F.lit(1.0).alias("trust")).distinct())
    # Instances without a score in a kind count as 0.
    score = lambda trust: cues.join(edges.join(trust, "value").groupBy("cue", "of").agg(F.sum("trust").alias("sum")), ["cue", "of"]).select(
        "cue", "of", (F.col("sum") / (F.col("n") + SMOOTHING)).alias("trust"))
    patterns = score(sure)
    for _ in range(ROUNDS - 1):
        reached = edges.where("kind is null").join(patterns, "cue").groupBy("value", "of").agg(F.max("trust").alias("trust"))
        patterns = score(stored(sure.union(reached)))
    return patterns.where(F.col("trust") >= TRUSTED).select(F.col("of").alias("kind"), "cue")


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows without their text, with ``base`` and ``found``: lists of kind, start and end, by kind and start.

    ``base`` has what the fixed patterns find, ``found`` also what trusted
    cues add. Offsets are characters, ends exclusive. Null is an empty text.
    """
    spans = "kinds array<int>, starts array<int>, ends array<int>, cues array<string>, other_starts array<int>, other_ends array<int>, other_cues array<string>"

    @F.pandas_udf(spans)
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([find(x) for x in texts], columns=[x.split()[0] for x in spans.split(", ")])

    cut = lambda starts, ends: F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")), lambda x: F.xxhash64(F.substring(F.col(text), x["s"] + 1, x["e"] - x["s"])))
    rows = docs.withColumn("_x", search(F.col(text)))
    x = F.col("_x")
    rows = stored(rows.select(
        *[c for c in docs.columns if c != text], F.monotonically_increasing_id().alias("_row"),
        F.arrays_zip(x["kinds"].alias("kind"), x["starts"].alias("start"), x["ends"].alias("end")).alias("base"),
        F.arrays_zip(x["cues"].alias("cue"), cut(x["starts"], x["ends"]).alias("value"), x["kinds"].alias("kind")).alias("_seeds"),
        F.arrays_zip(x["other_cues"].alias("cue"), cut(x["other_starts"], x["other_ends"]).alias("value"), x["other_starts"].alias("start"), x["other_ends"].alias("end")).alias("_others")))
    others = rows.select("_row", F.inline("_others"))
    instances = rows.select(F.inline("_seeds")).select("cue", "value", "kind").union(others.select("cue", "value", F.lit(None).cast("int")))
    added = others.join(trusted_cues(instances), "cue").groupBy("_row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("_added"))
    none = F.array().cast("array<struct<kind:int,start:int,end:int>>")
    return rows.join(added, "_row", "left").withColumn(
        "found", F.sort_array(F.concat("base", F.coalesce("_added", none)))).drop("_row", "_seeds", "_others", "_added")


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document holds of emails, IP addresses, payment cards and phone numbers."""
    names = F.array(*map(F.lit, KINDS))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
    of_kind = lambda i: F.size(F.filter("base", lambda x: x["kind"] == i)).cast("long")
    counts = [of_kind(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return find_personal_data(documents(spark, base_dir).select("doc_id", "text")).select(
        "doc_id", *counts, F.sha2(written(F.col("base")).cast("binary"), 256).alias("base_sha256"), written(F.col("found")).alias("spans"))
