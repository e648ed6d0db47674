"""Drop documents by simple measures, at cutoffs proven not to cost good ones.

Each rule rejects documents whose measure is above a cutoff. A cutoff is used for
a language only if labelled documents prove it safe there: were the true share of
good documents that it rejects above the limit, so few rejections among those
labelled good would have been seen with a very small probability (exact binomial
tail). That probability is shared out over all cutoffs, rules and languages
tested, so that all cutoffs in use hold at once with the stated confidence.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame, functions as F

from .tables import stage, without
from .words import GAP

#: Cutoffs to try for each measure, set before any label is seen.
CUTOFFS: Mapping[str, Sequence[float]] = {
    "symbol_share": (0.005, 0.01, 0.02, 0.03, 0.05, 0.1, 0.2),
    "word_length": (6.0, 6.25, 6.5, 6.75, 7.0, 8.0, 10.0),
    "duplicate_line_share": (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8),
    "repeat_share": (0.05, 0.1, 0.15, 0.2, 0.25),
}
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WINDOW = 8


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(keys: Column) -> Column:
    """Words inside windows whose key occurs twice or more."""

    def repeated(s: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(s, i)["key"] == F.get(s, j)["key"], F.lit(False))
        return F.array_sort(F.array_compact(F.transform(s, lambda x, i: F.when(same(i, i - 1) | same(i, i + 1), x["at"]))))

    def covered(at: Column) -> Column:
        after = F.slice(at, 2, F.greatest(F.size(at), F.lit(1)))
        steps = F.zip_with(at, after, lambda a, b: F.coalesce(F.least(b - a, F.lit(_WINDOW)), F.lit(_WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    in_order = F.sort_array(F.transform(keys, lambda k, i: F.struct(k.alias("key"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(_let(_let(in_order, repeated), covered))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each whole text, as ``long``: ``n_words``,
    ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line) and
    ``n_repeat_words`` (words in runs of eight that occur twice or more in the
    text); and ``base_failed``: under 20 words, or over 30% repeated words. Null
    texts have no words. Windows are told apart by a 64-bit hash."""
    docs = without(docs, *_COUNTS, "base_failed", "n_lines", "words", "lines", "keys")
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({
        "words": F.array_remove(F.split(text, GAP), ""),
        "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]"))})
    n = F.size("words")
    counted = split.withColumns({
        "n_words": n, "n_lines": F.size("lines"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "keys": F.when(n >= _WINDOW, F.transform(F.sequence(F.lit(1), n - (_WINDOW - 1)), lambda i: F.xxhash64(F.slice("words", i, _WINDOW))))
                 .otherwise(F.array().cast("array<bigint>"))})
    out = counted.withColumn("n_repeat_words", _repeat_words(F.col("keys"))).drop("words", "lines", "keys")
    out = out.withColumns({c: F.col(c).cast("long") for c in (*_COUNTS, "n_lines")})
    return out.withColumn("base_failed", (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words")))


def _measures() -> dict[str, Column]:
    share = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"symbol_share": share("n_symbols", "word_chars"), "word_length": share("word_chars", "n_words"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"), "repeat_share": share("n_repeat_words", "n_words")}


def _tail(n: Column, k: Column, p: float) -> Column:
    """Logarithm of the probability of at most ``k`` hits in ``n`` tries of probability ``p``."""
    start = F.struct((n * log(1 - p)).alias("term"), (n * log(1 - p)).alias("sum"))

    def add(state: Column, i: Column) -> Column:
        term = state["term"] + F.log((n - i + 1) / i) + log(p / (1 - p))
        high, low = F.greatest(term, state["sum"]), F.least(term, state["sum"])
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    return F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<bigint>")), start, add, lambda s: s["sum"])


def safe_cutoffs(labelled: DataFrame, most_rejected: float = 0.03, doubt: float = 0.05) -> list:
    """The cutoffs in use: rows of ``stratum``, ``rule`` and ``cutoff``.

    ``labelled`` holds measured documents with ``stratum`` and ``good``. Of all
    good documents of a stratum, the rules together reject at most
    ``most_rejected``, but for a chance of ``doubt`` over all strata. Among the
    cutoffs proven safe, the one that tells good from bad best is taken, a good
    document weighing as much as twenty bad ones, and the laxer on a tie; a rule
    that tells nothing is left out. A stratum with few labels gets no rules."""
    limit = most_rejected / len(CUTOFFS)
    tests = [(rule, c, value > c) for rule, value in _measures().items() for c in CUTOFFS[rule]]
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(c).alias("cutoff"), hit.alias("hit")) for r, c, hit in tests])).alias("t")
    counts = labelled.select("stratum", "good", each).groupBy("stratum", "t.rule", "t.cutoff").agg(
        F.count_if("good").alias("n"), F.count_if(F.col("good") & F.col("t.hit")).alias("k"),
        F.count_if(~F.col("good") & F.col("t.hit")).alias("caught"))
    strata = labelled.select("stratum").distinct().count()
    safe = counts.where(F.col("k") <= F.col("n") * limit).where(
        _tail(F.col("n"), F.col("k"), limit) <= log(doubt / (len(tests) * max(strata, 1))))
    gain = F.col("caught") - 20 * F.col("k")
    return (safe.where(gain > 0).groupBy("stratum", "rule").agg(F.max_by("cutoff", F.struct(gain, "cutoff")).alias("cutoff")).collect())


def _with_stratum(docs: DataFrame, stratum: str) -> DataFrame:
    return measure(without(docs, "kept", "stratum").withColumn("stratum", F.coalesce(F.col(f"`{stratum}`").cast("string"), F.lit(""))))


def _rejected(measured: DataFrame, labels: DataFrame) -> Column:
    """Whether a measured document fails the base rules or a cutoff of its stratum."""
    known = labels.where(F.col("quality").isNotNull()).groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    labelled = measured.where(~F.col("base_failed")).select("doc_id", "stratum", "n_lines", *_COUNTS).join(known, "doc_id")
    rejected, values = F.col("base_failed"), _measures()
    for row in safe_cutoffs(labelled):
        rejected = rejected | ((F.col("stratum") == row["stratum"]) & (values[row["rule"]] > row["cutoff"]))
    return rejected


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The counts of :func:`measure` without the text, and ``kept``.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good); only documents that
    pass the base rules count for the cutoffs, and of repeated labels any that says
    good does. ``stratum`` names the column whose values get cutoffs of their own;
    null is one of them. The driver holds the cutoffs of strata with enough labels."""
    measured = stage(_with_stratum(docs, stratum).drop("text"), "measured")
    return measured.withColumn("kept", ~_rejected(measured, labels)).drop("stratum", "n_lines")


def keep_good(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, unchanged."""
    rejected = _rejected(stage(_with_stratum(docs, stratum).select("doc_id", "stratum", "base_failed", "n_lines", *_COUNTS), "measured"), labels)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    measured = _with_stratum(docs.select(row, "doc_id", "text", f"`{stratum}`"), stratum)
    # not a filter: Spark would move it below the measures and work them out for each use
    return measured.select(F.inline(F.when(~rejected, F.array("row"))))
