"""Quality rules with thresholds that follow each language and source.

Every text gets a few measures of noise.  Quantile sketches of the measures are
taken per language and source; they merge into one sketch per language.  A
document fails where a measure lies far outside what is usual in its source or
in its language, or breaks a fixed base rule: fewer than 10 words, or over a
fifth of the words in repeated five-word windows.

What is usual is told by the median and the lower quartile, which noise in up to
half of the texts hardly moves.  A source with still more noise is held to
the limits of its language.  The limits depend on shares of texts, never on
their number, so a verdict stays when the same kinds of texts grow in volume.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from premia.llm.tables import documents, written

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MEASURES = ("symbol_share", "line_share", "word_length")
#: A measure is out of range beyond the median by this many times the distance from the lower quartile to the median,
REACH = 6.0
#: and by at least this much, so that groups without any noise do not reject a single sign of it.
ROOM = {"symbol_share": 0.05, "line_share": 0.3, "word_length": 8.0}


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """How many words lie in five-word windows that occur twice or more.

    Windows are sorted by hash, so equal ones are neighbours; the starts of
    those that have an equal neighbour, in order, give the words they cover.
    """

    def starts(windows: Column) -> Column:
        same = lambda at, by: F.coalesce(F.get(windows, at + by)["hash"] == F.get(windows, at)["hash"], F.lit(False))
        marked = F.transform(windows, lambda w, at: F.when(same(at, -1) | same(at, 1), w["at"]))
        return F.array_sort(F.array_compact(marked))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda here, i: F.least(F.coalesce(F.get(at, i + 1) - here, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashed = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda at: F.struct(
        F.xxhash64(*[F.get(w, at + i) for i in range(WINDOW)]).alias("hash"), at.alias("at")))
    found = let(F.sort_array(hashed(words)), lambda windows: let(starts(windows), covered))
    return F.when(F.size(words) > WINDOW, found).otherwise(F.lit(0))


def _word_measures(words: Column) -> Column:
    return F.struct(F.size(words).cast("long").alias("n_words"),
                    F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                    _repeat_words(words).cast("long").alias("n_repeat_words"))


def _dup_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda known: F.size(known) - F.size(F.array_distinct(known))).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` and a struct column __m with the measures of each text; a null text has no words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACES), lambda word: word != "")
    counts = F.struct(let(words, _word_measures).alias("of_words"),
                      F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                      _dup_lines(text).alias("n_dup_lines"), F.regexp_count(text, F.lit("\n")).alias("breaks"))

    def finish(m: Column) -> Column:
        w = m["of_words"]
        n, chars = F.greatest(w["n_words"], F.lit(1)), F.greatest(w["word_chars"], F.lit(1))
        return F.struct(
            w["n_words"].alias("n_words"), w["word_chars"].alias("word_chars"), m["n_symbols"].alias("n_symbols"),
            m["n_dup_lines"].alias("n_dup_lines"), w["n_repeat_words"].alias("n_repeat_words"),
            (m["n_symbols"] / chars).alias("symbol_share"), (m["n_dup_lines"] / (m["breaks"] + 1)).alias("line_share"),
            (w["word_chars"] / n).alias("word_length"),
            ((w["n_words"] < 10) | (100 * w["n_repeat_words"] > 20 * w["n_words"])).alias("base_failed"))

    return docs.withColumn("__m", let(counts, finish))


def thresholds(measures: DataFrame) -> DataFrame:
    """Upper limits per (lang, source), from the measures of all texts that pass the base rules."""
    sketches = written(measures.where("not __m.base_failed").groupBy("lang", "source").agg(
        *[F.kll_sketch_agg_double(F.col(f"__m.{m}")).alias(m) for m in MEASURES]),
        "quality-sketches")
    wider = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(m).alias(f"all_{m}") for m in MEASURES])
    wider = wider.withColumnRenamed("lang", "__lang")

    def usual(sketch: str, m: str) -> Column:
        at = F.kll_sketch_get_quantile_double(sketch, F.array(F.lit(0.25), F.lit(0.5)))
        return let(at, lambda q: q[1] + F.greatest((q[1] - q[0]) * REACH, F.lit(ROOM[m])))

    def limit(m: str) -> Column:
        return F.least(usual(m, m), usual(f"all_{m}", m)).alias(f"__max_{m}")

    return written(sketches.join(wider, F.col("lang").eqNullSafe(F.col("__lang"))).select(
        F.col("lang").alias("__lang"), F.col("source").alias("__source"), *[limit(m) for m in MEASURES]),
        "quality-thresholds")


def judged(rows: DataFrame) -> DataFrame:
    """``rows`` (lang, source, __m and more) with __kept."""
    rows = written(rows, "quality-measures")
    limits = thresholds(rows)
    met = F.lit(True)
    for m in MEASURES:
        met = met & F.coalesce(F.col(f"__m.{m}") <= F.col(f"__max_{m}"), F.lit(True))
    return rows.join(limits, rows["lang"].eqNullSafe(limits["__lang"]) & rows["source"].eqNullSafe(limits["__source"]),
                     "left").withColumn("__kept", ~F.col("__m.base_failed") & met)


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, lang, source, text): the base measures, base_failed and kept.

    Null and blank texts have no words and fail.  Null languages and sources
    are groups like others.  Rows are judged one by one, repeated ones too.
    """
    return judged(measured(docs.select("doc_id", "lang", "source", "text")).drop("text")).select(
        "doc_id", *[f"__m.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                         "base_failed")], F.col("__kept").alias("kept"))


def of_good_quality(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, in the same columns."""
    return judged(measured(docs)).where("__kept").select(*docs.columns)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_verdicts(documents(spark, folder))
