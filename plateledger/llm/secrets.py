"""Secrets in texts: assigned passwords and tokens, access keys, long hex strings, random-looking strings.

The first three have a written form and are found by pattern. For the rest, two
character Markov models, one of random strings and one of ordinary identifiers,
are trained from labelled samples, and a string is reported if the first explains
it better by a clear log-likelihood ratio. Only neighbours of which one is a letter and
neither a separator count, so dates, phone numbers, paths and web addresses stay ordinary. All of it is built from Spark's own
column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
# Shortest secret of each form: the assigned value, the whole key, the whole string.
SHORTEST = {"assign": 6, "access": 20, "hex": 24}
KINDS = ("assign", "access", "hex", "random")
STRING = r"[A-Za-z0-9+/_-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
LETTERS = 52
SPANS = "array<struct<kind:string,start:int,end:int>>"
# Most documents from which labelled strings are taken.
SECRET_DOCS, PLAIN_DOCS = 2000, 300


def _spans(text: Column, kind: str, pattern: str, likely: str, value_group: int = 0) -> Column:
    """Matches of ``pattern``, leftmost first and without overlap, as (kind, start, end) in code points.

    Each extraction starts where the last match ended (``\\G``) and also takes the text
    before the match, so lengths add up to positions. ``likely`` is a cheap test that
    every text with a valid match passes.
    """
    flags, body = ("(?i)", pattern[4:]) if pattern.startswith("(?i)") else ("", pattern)
    step = rf"{flags}\G([\s\S]*?)({body})"
    least = SHORTEST.get(kind, 0)
    whole, hits = F.regexp_extract_all(text, F.lit(step), F.lit(0)), F.regexp_extract_all(text, F.lit(step), F.lit(2))
    values = F.regexp_extract_all(text, F.lit(step), F.lit(2 + value_group)) if value_group else hits
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("out"))

    def add(state: Column, x: Column) -> Column:
        end = state["at"] + F.length(x["whole"])
        span = F.struct(F.lit(kind).alias("kind"), (end - F.length(x["hit"])).alias("start"), end.alias("end"))
        out = F.when(F.length(x["value"]) >= least, F.concat(state["out"], F.array(span))).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    rows = F.arrays_zip(whole.alias("whole"), hits.alias("hit"), values.alias("value"))
    return F.when(text.rlike(likely), F.aggregate(rows, start, add, lambda s: s["out"])).otherwise(
        F.array().cast(SPANS))


def patterned(text: Column) -> Column:
    """Spans of secrets that have a written form."""
    return F.concat(
        _spans(text, "assign", ASSIGNED, ASSIGNED.removesuffix("+)") + "{6,})", value_group=2),
        _spans(text, "access", ACCESS_KEY, r"AKIA[A-Z0-9]{16}"),
        _spans(text, "hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"))


def labelled_strings(docs: DataFrame, secret_docs: int = SECRET_DOCS, plain_docs: int = PLAIN_DOCS) -> DataFrame:
    """``(sample, secret)``: known secrets and ordinary long words from a bounded sample of ``docs``.

    Up to ``secret_docs`` documents with a key or hex string give the secrets, up to
    ``plain_docs`` documents give the words; those with the smallest hashes are used, copies once.
    Only hashes are sorted, and the texts of the drawn documents stay where they are.
    """
    docs = docs.where("text IS NOT NULL").select("text", F.xxhash64("doc_id", "text").alias("draw"))

    def drawn(rows: DataFrame, most: int) -> DataFrame:
        last = [r.draw for r in rows.select("draw").distinct().orderBy("draw").limit(most).collect()][-1:]
        return rows.where(F.col("draw") <= F.lit(last[0])).dropDuplicates(["draw"]) if last else rows.limit(0)

    holders = drawn(docs.where(F.col("text").rlike(r"AKIA[A-Z0-9]{16}|[0-9a-f]{24}")), secret_docs)
    secret = F.concat(F.regexp_extract_all("text", F.lit(r"AKIA[A-Z0-9]{16,}"), F.lit(0)),
                      F.regexp_extract_all("text", F.lit(r"[0-9a-f]{24,}"), F.lit(0)))
    words = F.filter(F.split("text", r"[^A-Za-z0-9+/_-]+"), lambda w: w.rlike("^[A-Za-z_-]{6,}$"))
    return holders.select(F.explode(secret).alias("sample"), F.lit(True).alias("secret")).unionByName(
        drawn(docs, plain_docs).select(F.explode(words).alias("sample"), F.lit(False).alias("secret")))


def markov_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random to ordinary) of each character pair, in alphabet order.

    ``samples(sample, secret)`` are labelled strings; characters beyond the
    alphabet are skipped. The result has a fixed size.
    """
    size = len(ALPHABET)
    places = F.sequence(F.lit(1), F.length("sample") - 1)
    pairs = (samples.where(F.length("sample") > 1).select("secret", "sample", F.explode(places).alias("i"))
             .select("secret", F.expr(f"instr('{ALPHABET}', substring(sample, i, 1))").alias("a"),
                     F.expr(f"instr('{ALPHABET}', substring(sample, i + 1, 1))").alias("b")))
    counts = {known: [[0] * size for _ in range(size)] for known in (True, False)}
    for row in pairs.where(f"a > 0 AND b > 0 AND least(a, b) <= {LETTERS} AND secret IS NOT NULL").groupBy("secret", "a", "b").count().collect():
        counts[row.secret][row.a - 1][row.b - 1] = row["count"]
    random, ordinary = (_chances(counts[known]) for known in (True, False))
    return [math.log(r / o) for r, o in zip(random, ordinary)]


def _chances(counts: list[list[int]], trust: float = 5.0) -> list[float]:
    """Chance of each next character, leaning on its overall frequency where a pair is rare."""
    total = sum(map(sum, counts))
    overall = [(sum(column) + 0.5) / (total + 0.5 * len(counts)) for column in zip(*counts)]
    return [(n + trust * p) / (sum(row) + trust) for row in counts for n, p in zip(row, overall)]


def _score(word: Column, ratio: Column) -> Column:
    """Sum of the log-likelihood ratios of a string's character pairs."""
    codes = F.transform(F.split(word, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def add(state: Column, code: Column) -> Column:
        known = (state["last"] > 0) & (code > 0) & (F.least(state["last"], code) <= LETTERS)
        pair = F.get(ratio, (state["last"] - 1) * len(ALPHABET) + code - 1)
        return F.struct(code.alias("last"), (state["sum"] + F.when(known, pair).otherwise(0.0)).alias("sum"))

    return F.aggregate(codes, F.struct(F.lit(0).alias("last"), F.lit(0.0).alias("sum")), add, lambda s: s["sum"])


def find_secrets(docs: DataFrame, ratio: list[float], least: float = 12.0) -> DataFrame:
    """All columns of ``docs`` with ``secrets``: its spans by start, then in the order of KINDS.

    ``ratio`` comes from ``markov_ratio``; strings of 20 or more characters that score
    ``least`` or more are reported as random, unless they overlap a patterned secret.
    The whole text is read. A null text has no secrets, and a column named ``secrets``
    is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(map(repr, ratio))), ",").cast("array<double>")

    def new(span: Column) -> Column:
        clear = ~F.exists("_written", lambda w: (w["start"] < span["end"]) & (span["start"] < w["end"]))
        word = F.substring(text, span["start"] + 1, span["end"] - span["start"])
        return clear & (_score(word, table) >= least)

    # Positions sort before kinds, so a struct led by both puts the spans in order.
    keyed = F.transform("_all", lambda s: F.struct(
        s["start"].alias("start"), F.array_position(F.array(*map(F.lit, KINDS)), s["kind"]).alias("rank"),
        s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    return (docs.drop("secrets").withColumn("_written", patterned(text))
            .withColumn("_all", F.concat("_written", F.filter(_spans(text, "random", STRING, STRING), new)))
            .withColumn("secrets", ordered).drop("_written", "_all"))


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are replaced once."""

    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        out = F.when(span["end"] <= state["at"], state["out"]).when(
            (span["start"] < state["at"]), state["out"]).otherwise(F.concat(state["out"], before, F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(
        spans, start, add, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, markov_ratio(labelled_strings(docs)))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    written = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, KINDS[:3]),
                        F.sha2(_listed(written), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"),
                        count("random"))
