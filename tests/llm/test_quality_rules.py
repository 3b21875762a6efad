"""Tests for text statistics against a pure-Python reference, and for frequent line removal."""

import re
from collections import Counter

from commitlake.llm import queries
from commitlake.llm.quality_rules import QualityRules, apply_rules, clean_documents
from tests.llm.corpora import (
    parametrize_join_strategies,
    make_documents,
    sort_records,
    make_edge_case_records,
    use_join_strategy,
    generate_text,
)
from tests.support import collect_sorted_rows, collect_dicts, get_executed_plan

COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def statistics(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def make_numbered_words(count):
    return " ".join(f"n{i}" for i in range(count))


def test_sample_matches_reference_without_python_udfs_and_keeps_most_rows(
    spark, sample_folder, sample_records
):
    result_df = queries.rule_verdicts(spark, sample_folder)
    actual = collect_sorted_rows(result_df, *COLUMNS, "kept")
    assert [row[:-1] for row in actual] == sort_records(
        statistics(*record) for record in sample_records
    )
    outcome_counts = Counter(row[-2:] for row in actual)
    assert (
        outcome_counts[True, True] == 0
        and outcome_counts[False, False] < 0.02 * outcome_counts[False, True]
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_handles_edge_cases_and_threshold_boundaries(spark):
    nine_word_phrase = "a b c d e f g h i"
    texts = [
        make_numbered_words(19),
        make_numbered_words(20),
        "x " * 8,
        "x " * 9,
        "#*$%&|<>!\n\n \n \nl\nl\nl\r\nl",
    ]
    texts += [
        f"{nine_word_phrase} {make_numbered_words(42)} {nine_word_phrase}",
        f"{nine_word_phrase} {make_numbered_words(41)} {nine_word_phrase}",
    ]
    records = [*enumerate(texts), *make_edge_case_records()]
    actual = collect_sorted_rows(apply_rules(make_documents(spark, records)), *COLUMNS)
    assert actual == sort_records(statistics(*record) for record in records)
    assert [row[-1] for row in actual[1:8]] == [
        True,
        False,
        True,
        True,
        True,
        False,
        True,
    ]


@parametrize_join_strategies
def test_removes_frequent_lines_per_host_and_drops_depleted_documents(spark, large):
    banner = generate_text("banner", 80)
    records = [
        (
            doc_id,
            f"{generate_text(doc_id)}\nHOME | About  us {2000 + doc_id}\n-----\n{banner}",
            "shop",
        )
        for doc_id in range(4)
    ]
    records += [
        (4, f"{banner}\nhome, about us", "shop"),
        (4, f"{banner}\nhome, about us", "shop"),
    ]
    records += [
        (doc_id, f"{generate_text(doc_id)}\n{banner}", "blog") for doc_id in range(5, 8)
    ]
    records += [
        (doc_id, f"{generate_text(doc_id)}\n{banner}", None) for doc_id in range(8, 12)
    ]
    records += [(doc_id, generate_text("copied"), "shop") for doc_id in range(12, 60)]
    with use_join_strategy(spark, large):
        actual = collect_dicts(
            apply_rules(make_documents(spark, records)).orderBy("doc_id")
        )
    assert [(row["n_removed_lines"], row["kept"]) for row in actual] == (
        [(2, True)] * 4
        + [(2, False)] * 2
        + [(0, True)] * 3
        + [(1, True)] * 4
        + [(0, True)] * 48
    )
    assert actual[0]["clean_text"] == f"{generate_text(0)}\n-----"
    assert (
        actual[4]["base_failed"],
        actual[4]["depleted"],
        actual[4]["clean_text"],
    ) == (False, True, "")


def test_applies_absolute_line_frequency_limit_to_large_hosts(spark):
    records = [
        (
            doc_id,
            generate_text(doc_id)
            + "\nSix times" * (doc_id < 6)
            + "\nFive times" * (doc_id < 5),
            "large",
        )
        for doc_id in range(300)
    ]
    docs_df = make_documents(spark, [*records, (300, "too short", "large")])
    cleaned_df = clean_documents(docs_df, rules=QualityRules(max_documents=5))
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (doc_id, text.replace("\nSix times", "")) for doc_id, text, _ in records
    ]


def test_empty_input(spark):
    assert apply_rules(make_documents(spark, [])).count() == 0
