"""Quality rules: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.llm.tables import read_table

#: White space that parts words, as a pattern of the JVM.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW_WORDS = 3

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in that is was for with be have "
    "der die das und den von zu mit im ist nicht ein "
    "le la les de des et en un une du que qui dans pour "
    "el los las y es una por con para no se"
).split()

#: Measure, least and greatest accepted value (None: no bound).  A document is kept when all hold.
RULES = (
    ("n_words", 50, None),
    ("repeat_word_share", None, 0.5),
    ("mean_word_chars", 2, 15),
    ("symbols_per_word", None, 0.3),
    ("stop_word_share", 0.02, None),
    ("duplicate_line_share", None, 0.5),
    ("ellipsis_line_share", None, 0.5),
    ("bullet_line_share", None, 0.9),
)
#: The first rules are the base ones: ``base_failed`` tells whether one of them is broken.
BASE_RULES = 2


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def repeat_words(words: Column) -> Column:
    """Words that stand in a window of three words found twice or more in the text.

    Windows are sorted by hash to find equal neighbours; their starts, in text order, then tell how
    many words each adds.
    """

    def window(i: Column) -> Column:
        parts = [F.get(words, i + k) for k in range(WINDOW_WORDS)]
        return F.struct(F.xxhash64(*parts).alias("hash"), i.alias("start"))

    def starts(windows: Column) -> Column:
        def same(x: Column, i: Column) -> Column:
            return F.get(windows, i)["hash"] == x["hash"]

        twice = F.filter(windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return F.sort_array(F.transform(twice, lambda x: x["start"]))

    def covered(at: Column) -> Column:
        step = F.transform(at, lambda p, i: F.coalesce(F.least(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS)))
        return F.aggregate(step, F.lit(0).cast("long"), lambda total, x: total + x)

    windows = F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window))
    some = bound(windows, lambda w: bound(starts(w), covered))
    return F.when(F.size(words) > WINDOW_WORDS, some).otherwise(F.lit(0).cast("long"))


def share(lines: Column, pattern: str) -> Column:
    return F.size(F.filter(lines, lambda x: x.rlike(pattern))) / F.greatest(F.size(lines), F.lit(1))


def measures(text: Column) -> Column:
    """A struct of all counts and ratios that the rules look at."""

    def of_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.char_length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeat_words(words).alias("n_repeat_words"),
            F.size(F.filter(words, lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop_words"),
        )

    def of_lines(lines: Column) -> Column:
        return F.struct(
            F.size(lines).alias("n_lines"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            share(lines, r"(\.\.\.|…)\s*$").alias("ellipsis_line_share"),
            share(lines, r"^\s*[-*•]\s").alias("bullet_line_share"),
        )

    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return F.struct(
        bound(words, of_words).alias("words"),
        bound(lines, of_lines).alias("lines"),
        F.char_length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
    )


def compiled(rules: tuple, value: Callable[[str], Column]) -> Column:
    """One condition that holds when every rule does."""
    parts = [value(name) >= low for name, low, _ in rules if low is not None]
    parts += [value(name) <= high for name, _, high in rules if high is not None]
    return reduce(Column.__and__, parts)


def apply_quality_rules(docs: DataFrame, rules: tuple = RULES, base_rules: int = BASE_RULES) -> DataFrame:
    """Each document's measures, whether a base rule is broken and whether it is kept.

    Null and empty texts count no words and fail the base rules.  Repeated rows are judged one by one;
    other columns are ignored.
    """

    def judged(m: Column) -> Column:
        n = F.greatest(m["words"]["n_words"], F.lit(1))
        values = {
            "n_words": m["words"]["n_words"],
            "repeat_word_share": m["words"]["n_repeat_words"] / n,
            "mean_word_chars": m["words"]["word_chars"] / n,
            "symbols_per_word": m["n_symbols"] / n,
            "stop_word_share": m["words"]["n_stop_words"] / n,
            "duplicate_line_share": m["lines"]["n_dup_lines"] / F.greatest(m["lines"]["n_lines"], F.lit(1)),
            "ellipsis_line_share": m["lines"]["ellipsis_line_share"],
            "bullet_line_share": m["lines"]["bullet_line_share"],
        }
        return F.struct(
            m["words"]["n_words"].alias("n_words"),
            m["words"]["word_chars"].alias("word_chars"),
            m["n_symbols"].alias("n_symbols"),
            m["lines"]["n_dup_lines"].alias("n_dup_lines"),
            m["words"]["n_repeat_words"].alias("n_repeat_words"),
            (~compiled(rules[:base_rules], values.get)).alias("base_failed"),
            compiled(rules, values.get).alias("kept"),
            *(values[name].alias(name) for name, *_ in rules if name != "n_words"),
        )

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", F.inline(F.array(bound(measures(text), judged))))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return apply_quality_rules(read_table(spark, tables_dir, "documents"))
