"""Quality rules whose cutoffs adapt to each language and source.

Every document is measured once. Mergeable quantile sketches of the measures are built per
(language, source), merged per language and over everything, and turned into upper fences: a
document is rejected when it lies far outside what is usual for its own kind. All of it runs as
built-in Spark expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_cohorts.llm.staging import free_name, stage

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each measure with the least distance from the median that can count as an outlier. It keeps
# a group whose documents are all alike from rejecting a document over one stray character.
MEASURES = {
    "symbol_share": 0.05,
    "duplicate_line_share": 0.4,
    "repeat_share": 0.35,
    "capital_share": 0.3,
    "word_length": 4.0,
}
# A fence lies this many times the spread between the median and the upper quartile above the median.
SPREADS = 8.0
# Documents from which a group's own fences count alone.
MIN_GROUP = 200
SKETCH_K = 2048


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once per row."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The runs of characters other than blank, tab, line feed, vertical tab, form feed and return."""
    blanks = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.array_remove(F.split(blanks, " "), "")


def repeated_words(word_list: Column) -> Column:
    """Words covered by a three-word window that occurs at least twice in the list.

    Windows are compared by 64-bit hash. Only texts with a repeated window pay for the sort.
    """

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def positions(s: Column) -> Column:
            repeated = F.filter(
                s,
                lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False))
                | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)),
            )
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        def lengths(p: Column) -> Column:
            steps = F.transform(p, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - at, F.lit(3))))
            return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

        return _let(_let(ordered, positions), lengths)

    def count(w: Column) -> Column:
        hashes = F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2)),
        )
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))

    return _let(word_list, count)


def measure_documents(documents: DataFrame) -> DataFrame:
    """`doc_id`, `lang`, `source` and the counts that the rules judge; a null text counts as empty."""
    text = F.coalesce(F.col("text"), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, " \t\x0b\f\r", "")) > 0
    lines = F.filter(F.split(text, "\n"), has_word)

    def counts(w: Column) -> Column:
        return F.struct(F.size(w).cast("long").alias("n_words"), repeated_words(w).cast("long").alias("n_repeat_words"))

    return documents.select(
        "doc_id",
        "lang",
        "source",
        _let(words(text), counts).alias("w"),
        F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.struct(F.size(x).alias("all"), F.size(F.array_distinct(x)).alias("distinct"))).alias("l"),
        (F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))).alias("n_capitals"),
    ).select(
        "doc_id",
        "lang",
        "source",
        "w.n_words",
        "word_chars",
        "n_symbols",
        (F.col("l.all") - F.col("l.distinct")).cast("long").alias("n_dup_lines"),
        "w.n_repeat_words",
        F.col("l.all").cast("long").alias("n_lines"),
        F.col("n_capitals").cast("long").alias("n_capitals"),
    )


def _with_shares(measured: DataFrame) -> DataFrame:
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(whole)), F.lit(0.0))
    return measured.withColumns(
        {
            "symbol_share": share("n_symbols", "word_chars"),
            "duplicate_line_share": share("n_dup_lines", "n_lines"),
            "repeat_share": share("n_repeat_words", "n_words"),
            "capital_share": share("n_capitals", "word_chars"),
            "word_length": share("word_chars", "n_words"),
        }
    )


def _fences(sketches: DataFrame) -> DataFrame:
    """One upper fence per measure from the sketches in each row."""

    def fence(name: str, least: float) -> Column:
        quantile = lambda rank: F.kll_sketch_get_quantile_double(F.col(name), F.lit(rank))
        return (quantile(0.5) + F.greatest(SPREADS * (quantile(0.75) - quantile(0.5)), F.lit(least))).alias(name)

    return sketches.select(
        *[c for c in sketches.columns if c not in MEASURES], F.struct(*[fence(*m) for m in MEASURES.items()]).alias("fence")
    )


def group_fences(shares: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """Fences for every (language, source).

    A group of `min_group` documents or more has its own. The fewer a group holds, the more its language's
    fences count, and those of the whole table in turn for small languages, so growth never makes a jump.
    """
    by_source = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m, SKETCH_K).alias(m) for m in MEASURES]
    )
    by_source = stage(by_source, "quality_sketches")
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    by_lang = _fences(by_source.groupBy("lang").agg(*merged)).withColumnsRenamed({"n": "lang_n", "fence": "lang_fence"})
    overall = _fences(by_source.agg(*merged)).select(F.col("fence").alias("all_fence"))
    own = _fences(by_source)
    joined = own.alias("o").join(by_lang.alias("l"), F.col("o.lang").eqNullSafe(F.col("l.lang"))).crossJoin(F.broadcast(overall))

    def blend(own: Column, n: str, wider: Column) -> Column:
        share = F.least(F.col(n) / F.lit(min_group), F.lit(1.0))
        return F.when(share == 1, own).otherwise(share * own + (1 - share) * wider)

    fence = [
        blend(F.col(f"fence.{m}"), "n", blend(F.col(f"lang_fence.{m}"), "lang_n", F.col(f"all_fence.{m}"))).alias(m) for m in MEASURES
    ]
    return joined.select("o.lang", "o.source", F.struct(*fence).alias("fence"))


def judge_quality(documents: DataFrame, min_group: int = MIN_GROUP) -> DataFrame:
    """One row per document with its counts, `base_failed` and the verdict `kept`.

    `base_failed` marks texts under 50 words or with over half their words in repeated windows;
    they are never kept. Of the rest, a document is kept when no measure lies above the fence of
    its language and source. A null text counts as empty, null languages and sources form groups
    of their own, repeated rows are judged each, an empty table gives an empty result, and only
    `doc_id`, `text`, `lang` and `source` are read.
    """
    shares = _with_shares(stage(measure_documents(documents), "quality_measures"))
    fences = group_fences(shares, min_group)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    usual = F.lit(True)
    for name in MEASURES:
        usual = usual & (F.col(name) <= F.col(f"fence.{name}"))
    same_group = F.col("d.lang").eqNullSafe(F.col("f.lang")) & F.col("d.source").eqNullSafe(F.col("f.source"))
    return (
        shares.alias("d")
        .join(fences.alias("f"), same_group)
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"), (~failed & usual).alias("kept"), *MEASURES,
        )
    )


def keep_good_documents(documents: DataFrame) -> DataFrame:
    """The documents that pass, with all their columns; every row of a kept `doc_id` stays.

    Rows without a `doc_id` each stay or go by their own text, language and source.
    """
    content = F.when(F.col("doc_id").isNull(), F.sha2(F.to_json(F.struct("text", "lang", "source")), 256))
    key = F.struct("doc_id", content.alias("content"))
    judged = judge_quality(documents.select(key.alias("doc_id"), "text", "lang", "source"))
    name = free_name(documents, "kept_key")
    kept = judged.where("kept").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(kept, key == F.col(name), "left_semi")
