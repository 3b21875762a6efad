"""Tests for each stage of the corpus pipeline. The email address is fictional."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from commitlake.llm import queries
from commitlake.sources.scratch import materialize
from tests.llm.corpora import make_documents, make_edge_case_records, generate_text
from tests.support import collect_sorted_rows, collect_dicts

LONG_TEXT = generate_text("long", 3000)
TEXTS = [
    generate_text(doc_id) + " you grumpkin" * (doc_id % 4 == 0) for doc_id in range(120)
]
TEXTS += [
    LONG_TEXT,
    f"  {LONG_TEXT}",
    f"{LONG_TEXT} more",
    f"{generate_text('letter')} ann@example.com",
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    docs = [
        {"doc_id": doc_id, "text": text, "source": "a", "n_chars": len(text)}
        for doc_id, text in enumerate(TEXTS)
    ]
    labels = [
        {"doc_id": doc_id, "quality": 1, "toxic": int(doc_id % 4 == 0)}
        for doc_id in range(100)
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def run_pipeline_stages(spark, docs_df, folder):
    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(df.dtypes == docs_df.dtypes for df in results[:-1])
    return results[1:]


def test_each_stage_consumes_previous_stage_output(spark, folder):
    *filtered_dfs, pieces_df = run_pipeline_stages(
        spark, queries.read_table(spark, folder, "documents"), folder
    )
    docs_by_stage = [
        {row["doc_id"]: row for row in collect_dicts(df)} for df in filtered_dfs
    ]
    non_toxic_ids = {
        doc_id for doc_id, text in enumerate(TEXTS) if "grumpkin" not in text
    }
    assert list(map(set, docs_by_stage)) == [
        non_toxic_ids,
        non_toxic_ids - {120},
        non_toxic_ids - {120, 122},
        non_toxic_ids - {120, 122},
    ]

    redacted_doc = docs_by_stage[3].pop(123)
    assert redacted_doc["text"].endswith(" <EMAIL>") and redacted_doc["n_chars"] == len(
        redacted_doc["text"]
    )
    assert docs_by_stage[3].items() <= docs_by_stage[2].items()

    packed_fractions = Counter()
    for piece in collect_dicts(pieces_df):
        packed_fractions[piece["doc_id"]] += piece["length"] / piece["doc_tokens"]
    assert packed_fractions == pytest.approx(dict.fromkeys(docs_by_stage[2], 1))
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, folder)
    ) == collect_sorted_rows(pieces_df)


def test_all_stages_handle_edge_cases(spark, folder):
    *filtered_dfs, pieces_df = run_pipeline_stages(
        spark, make_documents(spark, make_edge_case_records()), folder
    )
    # Null, empty and whitespace-only texts deduplicate to one row, as does the repeated row.
    assert [df.count() for df in filtered_dfs] == [13, 10, 10, 10]
    assert set(collect_sorted_rows(pieces_df, "doc_id")) == set(
        collect_sorted_rows(filtered_dfs[-1], "doc_id")
    )


def test_empty_input(spark, folder):
    assert [
        df.count()
        for df in run_pipeline_stages(spark, make_documents(spark, []), folder)
    ] == [0] * 5
