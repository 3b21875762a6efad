"""Rule-based quality filtering: text statistics and per-host boilerplate removal.

Boilerplate lines (menus, footers, notices) are detected by their document frequency within a host.
Only line hashes are shuffled for counting. The operator uses built-in DataFrame functions only.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_distinct,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from commitlake.llm.corpus import WHITE_SPACE, wrap_in_struct, text_or_empty
from commitlake.operators.joins import broadcast_if_small, join_aggregate
from commitlake.sources.scratch import materialize

WINDOW_WORDS = 8
SYMBOLS = "[#*$%&|<>]"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document filtering and boilerplate removal.

    A text fails the base checks if it has fewer than `min_words` words, or more than `max_repeat_percent`
    of them in repeated n-grams. A line is removed if it appears in more than `max_documents` documents
    of its host, or in both more than `max_host_share` of them and more than `tolerated_documents`. A
    document is flagged `depleted` if line removal leaves less than `min_remaining_share` of its
    characters, or fewer than `min_remaining_chars`.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_documents: int = 25
    max_host_share: float = 0.05
    tolerated_documents: int = 3
    min_remaining_share: float = 0.3
    min_remaining_chars: int = 60


def apply_rules(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per input row with `doc_id`, the `kept` flag and diagnostic columns.

    The diagnostics are the `text_statistics` of the full original text, `base_failed`, `n_removed_lines`
    and `depleted`. `clean_text` is the text with boilerplate removed; if it is not selected, no text
    is shuffled.

    Document frequencies count distinct texts, so duplicates count once and do not turn each other into
    boilerplate. Null hosts are grouped as one host, null ids are passed through, and null or empty text fails.
    """
    return _evaluate_rules(docs, host, rules).drop("row")


def clean_documents(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `apply_rules`, with all their columns and boilerplate removed from `text`."""
    passing_docs = _evaluate_rules(docs, host, rules).filter("kept")
    return passing_docs.select(
        col("row").withField("text", col("clean_text")).alias("row")
    ).select("row.*")


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a text, splitting words on ASCII whitespace.

    The fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines` (non-blank
    lines that duplicate an earlier line) and `n_repeat_words` (words covered by a repeated 8-gram).
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_dup_lines": _let(
                lines,
                lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return _let(array_remove(split(text, f"[{WHITE_SPACE}]"), ""), build_stats)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it for every element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    ngrams = transform(
        starts, lambda start: concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )

    def count_from_ngrams(ngrams: Column) -> Column:
        ordered = sort_array(
            transform(ngrams, lambda text, i: struct(text.alias("text"), i.alias("at")))
        )
        n_covered = _let(
            _let(ordered, _find_repeated_window_starts), _count_covered_words
        )
        return when(size(array_distinct(ngrams)) < size(ngrams), n_covered).otherwise(0)

    return when(size(words) > WINDOW_WORDS, _let(ngrams, count_from_ngrams)).otherwise(
        0
    )


def _find_repeated_window_starts(ordered: Column) -> Column:
    """Return the start positions of repeated n-grams in ascending order. `ordered` must be sorted by text."""

    def is_repeated(ngram: Column, i: Column) -> Column:
        return (ngram.text == get(ordered, i - 1).text) | (
            ngram.text == get(ordered, i + 1).text
        )

    return sort_array(F.filter(ordered, is_repeated).at)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted `starts`, counting overlaps once."""
    word_counts = transform(
        starts, lambda start, i: least(get(starts, i + 1) - start, lit(WINDOW_WORDS))
    )
    return aggregate(word_counts, lit(0), lambda acc, x: acc + x)


def _evaluate_rules(docs: DataFrame, host: str, rules: QualityRules) -> DataFrame:
    keyed_docs = wrap_in_struct(
        docs,
        doc_id=col("doc_id"),
        text=text_or_empty(),
        host=xxhash64(host),
        content=xxhash64(text_or_empty()),
    ).withColumn("copy", xxhash64("doc_id", "host"))
    with_stats = keyed_docs.select(
        "*", inline(array(text_statistics(col("text")))), length("text").alias("chars")
    )
    joined = with_stats.join(
        _find_boilerplate_lines(keyed_docs, rules), ["content", "copy"], "left"
    )

    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < rules.min_words) | is_repetitive
    min_chars = greatest(
        rules.min_remaining_share * col("chars"), lit(rules.min_remaining_chars)
    )
    is_depleted = coalesce(col("chars") - col("removed_chars") < min_chars, lit(False))
    return joined.select(
        "row",
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & ~is_depleted).alias("kept"),
        coalesce(array_size("removed"), lit(0)).cast("long").alias("n_removed_lines"),
        is_depleted.alias("depleted"),
        _remove_lines(col("text"), col("removed")).alias("clean_text"),
    )


def _find_boilerplate_lines(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the line numbers to drop (`removed`) and `removed_chars` for each document with boilerplate.

    Lines are normalised to lowercase letters before comparison, so digits in dates and counters,
    punctuation and whitespace are ignored. A line without letters is never removed.
    """
    letters = regexp_replace(lower("line"), r"[^\p{L}\p{M}]+", "")
    line_hash = _let(
        letters, lambda normalized: when(normalized != "", xxhash64("host", normalized))
    )
    exploded = keyed_docs.select(
        "host",
        "content",
        "copy",
        posexplode(split("text", "\n")).alias("number", "line"),
    )
    lines = materialize(
        exploded.withColumns({"line": line_hash, "chars": length("line") + 1})
    )

    doc_count = count_distinct("content")
    host_counts = (
        lines.filter("number = 0")
        .groupBy("host")
        .agg(doc_count.alias("host_documents"))
    )
    line_counts = (
        lines.filter("line IS NOT NULL")
        .groupBy("host", "line")
        .agg(doc_count.alias("documents"))
    )
    host_threshold = greatest(
        rules.max_host_share * col("host_documents"), lit(rules.tolerated_documents)
    )
    candidates = line_counts.filter(
        col("documents") > min(rules.tolerated_documents, rules.max_documents)
    )
    threshold = least(host_threshold, lit(rules.max_documents))
    frequent_lines = join_aggregate(candidates, host_counts, "host").filter(
        col("documents") > threshold
    )

    boilerplate = lines.join(
        broadcast_if_small(frequent_lines.select("line")), "line", "left_semi"
    )
    return (
        boilerplate.select("content", "copy", "number", "chars")
        .distinct()
        .groupBy("content", "copy")
        .agg(
            collect_list("number").alias("removed"),
            F.sum("chars").alias("removed_chars"),
        )
    )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        return transform(
            array_except(sequence(lit(0), size(lines) - 1), line_numbers),
            lambda i: lines[i],
        )

    return when(line_numbers.isNull(), text).otherwise(
        array_join(_let(split(text, "\n"), filter_lines), "\n")
    )
