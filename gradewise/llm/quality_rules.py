"""Rule-based text quality with cutoffs that provably reject few good documents.

Fixed rules fail texts that are very short or repeat themselves.  Beyond them, each measure in
``MEASURES`` has a cutoff per stratum (such as a language) that is learnt from labelled documents:
the lowest one on a fixed grid for which an exact binomial test shows that at most its share of
``max_false`` of the good documents exceeds it.  The tests of all strata, measures and cutoffs
share the error ``alpha`` (Bonferroni).  A stratum with too few labels to prove anything has no
cutoffs, so nothing is rejected there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.llm.expressions import BLANKS, bind, words
from gradewise.llm.storage import stored

_SHARES = [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.18, 0.25, 0.35, 0.5]
MEASURES = {
    "symbols": ("n_symbols / greatest(word_chars, 1)", _SHARES),
    "repeats": ("n_repeat_words / greatest(n_words, 1)", _SHARES),
    "lines": ("n_dup_lines / greatest(n_lines, 1)", _SHARES),
    "length": ("word_chars / greatest(n_words, 1)", [7, 8, 9, 10, 12, 14, 17, 20, 25, 30]),
}


def _repeated_words(tokens: Column) -> Column:
    """Words inside three-word windows that the text holds at least twice.

    Equal windows are neighbours once (hash, place) pairs are sorted.  The places of the repeated
    windows, in order, cover min(3, distance to the next) words each.
    """
    windows = bind(tokens, lambda w: F.array_sort(F.transform(
        F.sequence(F.lit(1), F.size(w) - 2),
        lambda i: F.struct(F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)).alias("h"), i.alias("i")))))
    first = F.array(F.lit(None).cast("struct<h:bigint,i:int>"))
    like_next = bind(windows, lambda xs: F.array(F.struct(xs.alias("all"), F.zip_with(
        xs, F.slice(xs, 2, F.size(xs)), lambda a, b: a["h"].eqNullSafe(b["h"])).alias("same"))))[0]
    repeated = bind(like_next, lambda both: F.zip_with(
        F.zip_with(both["all"], both["same"], lambda a, same: F.struct(a["h"].alias("h"), a["i"].alias("i"), same.alias("same"))),
        F.concat(first, both["all"]), lambda a, b: F.when(a["same"] | a["h"].eqNullSafe(b["h"]), a["i"])))
    places = F.array_sort(F.array_compact(repeated))
    covered = bind(places, lambda p: F.aggregate(
        F.zip_with(p, F.slice(p, 2, F.size(p)), lambda a, b: F.least(F.lit(3), F.coalesce(b - a, F.lit(3)))), F.lit(0), lambda s, x: s + x))
    return F.when(F.size(tokens) >= 3, covered).otherwise(0)


def text_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, with the counts that the rules use.

    n_words, word_chars (characters in words), n_symbols (any of ``#*$%&|<>``), n_lines and n_dup_lines
    (lines with a word, and those equal to an earlier one), n_repeat_words (words in repeated three-word
    windows).  A null text counts as an empty one.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    tokens = words(text)
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    counts = bind(tokens, lambda w: F.struct(F.size(w).alias("n_words"), _repeated_words(w).alias("n_repeat_words")))
    counted = docs.select(
        *(F.col(f"`{c}`") for c in docs.columns if c != text_col), counts.alias("__words"),
        F.length(F.regexp_replace(text, BLANKS, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("__lines"))
    return (counted.withColumns({"n_words": F.col("__words.n_words").cast("long"), "n_repeat_words": F.col("__words.n_repeat_words").cast("long"),
                                 "n_lines": F.col("__lines.n").cast("long"), "n_dup_lines": F.col("__lines.dup").cast("long")})
            .drop("__words", "__lines"))


def binomial_tail(n: Column, k: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact up to rounding, for k up to n * p; 1 beyond.

    The largest term is taken by logarithms, the smaller ones follow from it by their ratios.
    """
    top = F.aggregate(F.when(k > 0, F.sequence(F.lit(1).cast("long"), k)).otherwise(F.array().cast("array<long>")),
                      k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)), lambda s, i: s + F.log((n - i + 1) / i))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    terms = F.when(k > 0, F.sequence(k, F.lit(1).cast("long"))).otherwise(F.array().cast("array<long>"))

    def below(s: Column, i: Column) -> Column:
        term = s["term"] * i / (n - i + 1) * ((1 - p) / p)
        return F.struct(term.alias("term"), (s["total"] + term).alias("total"))

    total = F.aggregate(terms, start, below, lambda s: s["total"])
    return F.when(k <= n * p, F.least(F.lit(1.0), F.exp(top) * total)).otherwise(F.lit(1.0))


def certified_cutoffs(good: DataFrame, stratum_col: str, max_false: float, alpha: float) -> DataFrame:
    """Per stratum, the lowest proven cutoff of each measure (null if none) from good documents' counts."""
    allowed = max_false / len(MEASURES)
    grid = {f"{name}_{j}": (F.expr(value), cut) for name, (value, cuts) in MEASURES.items() for j, cut in enumerate(cuts)}
    above = good.groupBy(stratum_col).agg(F.count("*").alias("n"), *(F.count_if(value > cut).alias(c) for c, (value, cut) in grid.items()))
    tests = above.agg(F.count("*").alias("strata"))
    counted = above.join(F.broadcast(tests))  # one row
    proven = {c: F.when(binomial_tail(F.col("n"), F.col(c), allowed) <= alpha / (len(grid) * F.col("strata")), F.lit(float(cut)))
              for c, (_, cut) in grid.items()}
    return counted.select(F.col(stratum_col).alias("__stratum"),
                          *(F.coalesce(*(proven[f"{name}_{j}"] for j in range(len(cuts)))).alias(f"__{name}") for name, (_, cuts) in MEASURES.items()))


def judge(docs: DataFrame, labels: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", stratum_col: str = "lang",
          label_col: str = "quality", max_false: float = 0.04, alpha: float = 0.05) -> DataFrame:
    """``docs`` without their text, with their counts, ``base_failed`` and ``kept``.

    ``labels`` marks some documents' quality as 1 (good) or 0.  ``base_failed``: under 50 words, or more
    than half of the words in repeated windows.  ``kept`` is false for those, and for documents beyond a
    proven cutoff of their stratum.  A null stratum is one of its own.  Every row gets a verdict.
    """
    counts = text_counts(docs, text_col).withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    counts = stored(counts, "text-counts")
    good = labels.where(F.col(label_col) == 1).select(F.col(id_col).alias("__id")).distinct()
    cutoffs = certified_cutoffs(counts.where(~F.col("base_failed")).join(good, F.col(id_col) == F.col("__id"), "left_semi"),
                                stratum_col, max_false, alpha)
    beyond = F.lit(False)
    for name, (value, _) in MEASURES.items():
        beyond |= F.coalesce(F.expr(value) > F.col(f"__{name}"), F.lit(False))
    return (counts.join(stored(cutoffs, "rule-cutoffs"), F.col(stratum_col).eqNullSafe(F.col("__stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~beyond)
            .drop("__stratum", *(f"__{name}" for name in MEASURES)))
