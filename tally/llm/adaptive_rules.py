"""Quality rules whose cutoffs come from the corpus itself.

Every document gets a few shape measures. Quantile sketches of the measures
are merged per language and source, and a document is rejected when a measure
lies far outside the middle half of its group. Absolute cutoffs remain only
for texts that no group should excuse: very short ones and ones that mostly
repeat themselves.

All of it is built from DataFrame functions: the sketches combine map-side, so
a source with a third of all rows sends one small row per task.

Defined cases: a null text has no words and fails the base rules, like an
empty one; null languages and sources form groups of their own; repeated rows
are judged alike and all stay in the output; groups too small to show a spread
fall back to the minimum widths in :data:`MEASURES`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.llm.staging import Stage

#: Characters between words, and characters counted as symbols.
SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Fences stand this many interquartile ranges beyond the quartiles.
FENCE = 4.0
#: Measure: its least interquartile range, so that uniform groups don't reject small differences.
MEASURES = {"__symbol_rate": 0.02, "__dup_line_rate": 0.06, "__repeat_rate": 0.1, "__word_length": 0.6}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over ``value``, which is computed once per row however often it is used."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more.

    A window's hash and position share one long: the position takes as many
    low bits as the text needs. Sorting these longs puts equal windows side
    by side.
    """

    def covered(at: Column) -> Column:
        """Words covered by windows that start at the sorted positions ``at``."""
        gaps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

    def repeated(keys: Column, bits: Column) -> Column:
        window = lambda x: F.call_function("shiftright", x, bits)
        twin = F.filter(
            keys,
            lambda k, i: F.coalesce(window(k) == window(F.get(keys, i + 1)), F.lit(False))
            | F.coalesce(window(k) == window(F.get(keys, i - 1)), F.lit(False)),
        )
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        return let(F.sort_array(F.transform(twin, lambda k: k.bitwiseAND(mask))), covered)

    def packed(hashes: Column, bits: Column) -> Column:
        keys = F.transform(
            hashes,
            lambda h, i: F.call_function(
                "shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits
            ).bitwiseOR(i.cast("long")),
        )
        return let(F.sort_array(F.slice(keys, 1, F.size(hashes) - 2)), lambda k: repeated(k, bits))

    bits = F.length(F.bin(F.size(words).cast("long")))
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) < 3, F.lit(0).cast("long")).otherwise(
        let(bits, lambda b: let(hashed, lambda h: packed(h, b)))
    )


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long"))


def text_measures(text: Column) -> Column:
    """Struct of word, character, symbol, duplicate-line and repeated-word counts of ``text``."""
    whole = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(whole, SPACE + "+"), lambda w: w != "")
    return let(
        words,
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            _duplicate_lines(whole).alias("n_dup_lines"),
            _repeat_words(w).alias("n_repeat_words"),
        ),
    )


def measured(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``measures``: the base counts and ``base_failed``, the verdict of the base rules."""
    m = F.col("measures")
    failed = (m.n_words < MIN_WORDS) | (100 * m.n_repeat_words > MAX_REPEAT_PERCENT * m.n_words)
    return docs.withColumn("measures", text_measures(docs[text])).withColumn(
        "measures", m.withField("base_failed", failed)
    )


def _rates(m: Column) -> dict[str, Column]:
    """The judged measures; duplicate lines count per ten words, about one per line."""
    words = F.greatest(m.n_words, F.lit(1)).cast("double")
    return {
        "__symbol_rate": m.n_symbols / words,
        "__dup_line_rate": m.n_dup_lines / words * 10,
        "__repeat_rate": m.n_repeat_words / words,
        "__word_length": m.word_chars / words,
    }


def group_fences(rows: DataFrame, groups: tuple[str, ...]) -> DataFrame:
    """Lower and upper bound of every measure per group, from merged quantile sketches.

    Rows that fail the base rules don't shape the bounds.
    """
    m = F.col("measures")
    passed = rows.select(*groups, *[F.when(~m.base_failed, c).alias(n) for n, c in _rates(m).items()])
    sketches = passed.groupBy(*groups).agg(
        F.count(next(iter(MEASURES))).alias("__n"), *[F.kll_sketch_agg_double(n).alias(n) for n in MEASURES]
    )
    bounds = []
    for name, least in MEASURES.items():
        low, high = (
            F.when(F.col("__n") > 0, F.kll_sketch_get_quantile_double(name, F.lit(q))) for q in (0.25, 0.75)
        )
        reach = FENCE * F.greatest(high - low, F.lit(least))
        bounds += [(low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high")]
    return sketches.select(*[F.col(g).alias(f"__group_{g}") for g in groups], *bounds)


def adaptive_quality(measures: DataFrame, groups: tuple[str, ...] = ("lang", "source")) -> DataFrame:
    """Add the verdict ``kept`` to rows that :func:`measured` has measured.

    The rows are stored once, so that no text is measured twice; drop columns
    that the caller doesn't need, such as the text, before the call. The table
    of bounds has one row per group; Spark broadcasts it while it is small and
    splits hot groups of the join when it isn't.
    """
    stage = Stage(measures.sparkSession, "adaptive_rules")
    rows = stage.save(measures, "measures")
    fences = stage.save(group_fences(rows, groups), "fences")
    inside = F.lit(True)
    for name, rate in _rates(F.col("measures")).items():
        inside &= F.coalesce(rate.between(F.col(f"{name}_low"), F.col(f"{name}_high")), F.lit(True))
    return (
        rows.drop("kept")
        .join(fences, [rows[g].eqNullSafe(fences[f"__group_{g}"]) for g in groups], "left")
        .withColumn("kept", ~F.col("measures.base_failed") & inside)
        .drop(*fences.columns)
    )
