"""Quality rules whose thresholds adapt to each language and source.

Word, symbol and repetition figures of every document are summarised in
mergeable quantile sketches.  A document is an outlier if a figure lies far
above the lower quantiles of its language, which junk, having high figures,
does not move.  A source whose own figures run higher raises that limit a
little, but never so far that a source full of junk makes its junk ordinary.  Everything runs on Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from amlwatch.functions.materialize import checkpointed
from amlwatch.llm.tables import read

BLANKS = " \t\n\u000b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Figure, and how far above the lower quartile a value may lie at least.
FIGURES = {
    "symbols": ("n_symbols / n_words", 0.1),
    "dup_lines": ("n_dup_lines / n_lines", 0.3),
    "repeats": ("n_repeat_words / n_words", 0.2),
    "word_length": ("word_chars / n_words", 3.0),
}
#: A source raises its language's limit by at most this share of the least distance above.
SOURCE_RAISE = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words.

    Null and blank texts have none of anything.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    blank = F.array().cast("array<string>")
    split = docs.withColumns(
        {
            "_words": F.when(trimmed == "", blank).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")),
            "_lines": F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != ""),
            "word_chars": _without(text, BLANKS).cast("long"),
            "n_symbols": (F.length(text) - _without(text, SYMBOLS)).cast("long"),
        }
    )
    windows = F.expr(
        "array_sort(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> "
        "struct(xxhash64(w, _words[i + 1], _words[i + 2]) AS h, i AS i)))"
    )
    counted = split.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": windows,
        }
    )
    # Equal windows are neighbours once sorted; their places, sorted again, give the words they cover.
    twice = F.expr(
        "array_sort(transform(filter(_windows, (w, j) -> w.h = get(_windows, j - 1).h OR w.h = get(_windows, j + 1).h), w -> w.i))"
    )
    covered = F.expr(
        "aggregate(_twice, struct(0L AS n, 0 AS end), (a, i) -> "
        "struct(a.n + 3 - greatest(0, a.end - i) AS n, i + 3 AS end), a -> a.n)"
    )
    return counted.withColumn("_twice", twice).withColumn("n_repeat_words", covered).drop("_words", "_lines", "_windows", "_twice")


def fences(figures: DataFrame, keys: list[str], suffix: str) -> DataFrame:
    """The highest ordinary value of each figure for each group.

    That is the lower quartile, plus six times its distance from the twentieth part.
    """
    sketches = figures.groupBy(*keys).agg(*[F.kll_merge_agg_double(f"_{name}").alias(name) for name in FIGURES])
    quantile = lambda name, q: F.kll_sketch_get_quantile_double(name, F.lit(q))
    return sketches.select(
        *keys,
        *[
            (quantile(name, 0.25) + F.greatest(F.lit(margin), 6 * (quantile(name, 0.25) - quantile(name, 0.05)))).alias(f"{name}{suffix}")
            for name, (_, margin) in FIGURES.items()
        ],
    )


def judge_quality(docs: DataFrame) -> DataFrame:
    """(doc_id, counts, base_failed, kept) for each row of (doc_id, text, lang, source).

    base_failed marks texts under 50 words and those of which more than half the
    words repeat.  kept also needs every figure within its language's fence, as
    raised by its source.  Null languages and sources form groups of their own.
    """
    measured = checkpointed(
        measure(docs.select("doc_id", "text", F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"))).drop("text")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    rows = measured.withColumn("base_failed", base_failed).withColumns(
        {name: F.when(F.col("n_words") > 0, F.expr(figure)).cast("double") for name, (figure, _) in FIGURES.items()}
    )
    sketched = (
        rows.where("NOT base_failed").groupBy("lang", "source")
        .agg(*[F.kll_sketch_agg_double(name).alias(f"_{name}") for name in FIGURES])
    )
    limits = fences(sketched, ["lang", "source"], "_source").join(fences(sketched, ["lang"], "_lang"), "lang")
    ordinary = [
        F.col(name) <= F.least(F.greatest(f"{name}_source", f"{name}_lang"), F.col(f"{name}_lang") + SOURCE_RAISE * margin)
        for name, (_, margin) in FIGURES.items()
    ]
    kept = ~F.col("base_failed")
    for test in ordinary:
        kept &= F.coalesce(test, F.lit(True))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return rows.join(limits, ["lang", "source"], "left").select("doc_id", *counts, "base_failed", kept.alias("kept"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rule figures and verdict of every document."""
    return judge_quality(read(spark, tables_dir, "documents"))
