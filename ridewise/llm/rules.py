"""Quality rules whose cutoffs are certified on labelled texts.

Each rule rejects texts whose statistic is above a cutoff.  Labelled good texts show how often a
cutoff would reject a good text.  The exact binomial test must rule out a false-rejection rate
above the limit, for every stratum of text length on its own.  Cutoffs are tried from lenient to
strict and the last one that passes is used (a fixed testing order needs no further correction);
the error level is divided over all strata and rules, and the limit over the rules.

The work is one pass of SQL functions for each text and one small aggregate.  Words, lines and
windows are compared within the row, so no text is split over tasks and nothing is shuffled
but the counts.

Results: a missing text has no words.  A stratum with too few labelled texts to certify any cutoff
keeps all that the fixed rules keep.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.session import run_dir

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
#: Share of good texts that all rules together may reject, and the chance that this fails anywhere.
FALSE_REJECTIONS = 0.02
ERROR = 0.05
#: First word counts of the strata.
STRATA = (0, 200, 1000)

#: Rules: a share of each text, and its cutoffs from lenient to strict.
RULES: dict[str, tuple[str, tuple[float, ...]]] = {
    "symbols": ("n_symbols / word_chars", (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02)),
    "shouts": ("n_shouts / word_chars", (0.5, 0.3, 0.2, 0.15, 0.1, 0.07, 0.05, 0.03, 0.02)),
    "lines": ("n_dup_lines / n_lines", (0.8, 0.6, 0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
    "repeats": ("n_repeat_words / n_words", (0.5, 0.4, 0.3, 0.2, 0.15, 0.1)),
}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Compute ``value`` once and use it in ``body`` as often as needed."""
    return F.transform(F.array(value), body)[0]


def repeated_window_words(words: Column) -> Column:
    """Number of words inside three-word windows that occur at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 2, F.lit(0))),
                           lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def covered(found: Column) -> Column:
        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.transform(
            F.filter(s, lambda x, j: (x["h"] == F.get(s, j + 1)["h"]) | (x["h"] == F.get(s, j - 1)["h"])),
            lambda x: x["i"]))
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.sort_array(again), start, lambda a, i: F.struct(
            i.alias("last"), (a["total"] + F.least(F.lit(3), i - a["last"])).alias("total")), lambda a: a["total"])

    return let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), lambda found: F.when(
        F.size(F.array_distinct(found)) < F.size(found), covered(found)).otherwise(F.lit(0)))


def text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts that the rules look at."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    made = ("n_words", "n_repeat_words", "n_lines", "n_dup_lines", "word_chars", "n_symbols", "n_shouts")
    kept = [c for c in docs.columns if c not in ("text", *made)]

    def only(characters: str) -> Column:
        return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")

    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    counted = let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), repeated_window_words(w).cast("long").alias("n_repeat_words")))
    lined = let(lines, lambda x: F.struct(F.size(x).cast("long").alias("n_lines"),
                                          (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return (docs.select(*kept, counted.alias("_w"), lined.alias("_l"),
                        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
                        only(r"#*$%&|<>").alias("n_symbols"), only("!").alias("n_shouts"))
            .select(*kept, "_w.*", "_l.*", "word_chars", "n_symbols", "n_shouts"))


def base_failed() -> Column:
    """The fixed rule: under 50 words, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def stratum() -> Column:
    return sum((F.col("n_words") >= low).cast("int") for low in STRATA)


def log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series at n + 10, where it is exact to double precision."""
    y = n + 10.0
    series = (y * F.log(y) - y + 0.5 * F.log(y * 6.283185307179586) + 1 / (12 * y)
              - 1 / (360 * y * y * y) + 1 / (1260 * y * y * y * y * y))
    return series - sum(F.log(n + float(i)) for i in range(1, 11))


def binomial_cdf(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) and k below the mean, summed from the largest term down.

    Terms more than 40 standard deviations below ``k`` are under the precision of a double.
    """
    k, n = k.cast("double"), n.cast("double")
    largest = F.exp(log_factorial(n) - log_factorial(k) - log_factorial(n - k)
                    + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    steps = F.sequence(F.lit(0), F.least(k, 40 * F.sqrt(k) + 50).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total"))
    total = F.aggregate(steps, start, lambda a, j: F.struct(
        (a["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
        (a["total"] + a["term"]).alias("total")), lambda a: a["total"])
    return largest * total


def certified_cutoffs(good: DataFrame, limit: float = FALSE_REJECTIONS, error: float = ERROR) -> DataFrame:
    """One row for each stratum with the cutoff of every rule, null where none is certified.

    ``good`` holds the counts of labelled good texts that pass the fixed rule.
    """
    rate, level = limit / len(RULES), error / (len(RULES) * len(STRATA))
    counts = good.groupBy(stratum().alias("stratum")).agg(F.count("*").alias("n"), *[
        F.count(F.when(F.expr(share) > cut, 1)).alias(f"{rule}_{i}")
        for rule, (share, cuts) in RULES.items() for i, cut in enumerate(cuts)])
    tried = [F.struct(F.lit(rule).alias("rule"), F.lit(cut).alias("cut"), F.col(f"{rule}_{i}").alias("k"))
             for rule, (_, cuts) in RULES.items() for i, cut in enumerate(cuts)]
    rows = counts.select("stratum", "n", F.explode(F.array(*tried)).alias("t")).select("stratum", "n", "t.*")
    passed = F.when(F.col("k") < F.col("n") * rate, binomial_cdf(F.col("k"), F.col("n"), rate) <= level).otherwise(False)
    lenient = Window.partitionBy("stratum", "rule").orderBy(F.desc("cut")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("passed", F.min(passed).over(lenient))
    return rows.groupBy("stratum").agg(*[
        F.min(F.when((F.col("rule") == rule) & F.col("passed"), F.col("cut"))).alias(f"cut_{rule}") for rule in RULES])


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, ``base_failed`` and ``kept`` for every row of ``docs(doc_id, text)``.

    ``labels(doc_id, good)`` marks texts known to be good; others teach nothing.
    """
    spark = docs.sparkSession
    path = f"{run_dir(spark, 'quality-rules')}/counts"
    text_counts(docs).write.parquet(path)
    counts = spark.read.parquet(path).withColumn("base_failed", base_failed())
    good = counts.filter("not base_failed").join(labels.filter("good").select("doc_id").distinct(), "doc_id")
    cutoffs = certified_cutoffs(good)
    rejected = F.lit(False)
    for rule, (share, _) in RULES.items():
        rejected = rejected | F.coalesce(F.expr(f"try_divide({share.replace(' / ', ', ')})") > F.col(f"cut_{rule}"), F.lit(False))
    # At most one row for each stratum, so the broadcast never grows.
    return (counts.withColumn("stratum", stratum()).join(F.broadcast(cutoffs), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~rejected)
            .drop("stratum", *[f"cut_{rule}" for rule in RULES]))
