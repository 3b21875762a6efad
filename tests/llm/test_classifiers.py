"""Tests for the factorization machine and both classifiers on held-out rows. Insults and groups are fictional."""

import random
from functools import partial
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from commitlake.llm import classifier, quality_model, queries, toxicity
from commitlake.llm.classifier import SampleLimits
from commitlake.llm.factorization import FactorizationMachine, SparseRows
from tests.llm.corpora import (
    make_documents,
    sort_records,
    make_edge_case_records,
    generate_text,
)
from tests.support import (
    collect_sorted_rows,
    get_data_folder,
    collect_dicts,
    read_table,
)

CLASSIFIERS = {
    "toxicity": (toxicity.fit_toxicity, toxicity.toxicity_scores),
    "quality": (
        partial(quality_model.fit_quality, metadata=["n_chars"]),
        quality_model.quality_scores,
    ),
}


def make_labels(spark, records):
    return spark.createDataFrame(records, "doc_id long, label int")


@pytest.fixture
def machine_and_rows():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(5, 6)) * (rng.random((5, 6)) < 0.7)
    model = FactorizationMachine(
        rng.normal(size=1), rng.normal(size=6), rng.normal(size=(3, 6)) / 2
    )
    return model, dense, SparseRows(5, *dense.nonzero(), dense[dense != 0])


def test_linear_time_scoring_matches_pairwise_sum(machine_and_rows):
    model, dense, sparse_rows = machine_and_rows
    weights = model.factors.T @ model.factors
    interactions = sum(
        weights[i, j] * dense[:, i] * dense[:, j] for i, j in combinations(range(6), 2)
    )
    logits = model.bias + dense @ model.linear + interactions
    assert model.probabilities(sparse_rows) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_gradients_match_finite_differences(machine_and_rows):
    model, _, sparse_rows = machine_and_rows
    targets = np.array([1, 0, 0, 1, 1])

    def compute_log_loss():
        return -np.log(np.abs(1 - targets - model.probabilities(sparse_rows))).mean()

    for params, gradient in zip(
        [model.bias, model.linear, model.factors], model.gradients(sparse_rows, targets)
    ):
        for index in np.ndindex(params.shape):
            baseline_loss = compute_log_loss()
            params[index] += 1e-7
            assert (compute_log_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_toxicity_model_learns_insult_and_target_group_interaction(spark):
    rng = random.Random(1)
    cases = [
        (rng.choice(["gnomes", "pixies"]), rng.choice(["mossy", "flighty"]))
        for _ in range(1200)
    ]
    labels = [
        int(case in [("gnomes", "mossy"), ("pixies", "flighty")]) for case in cases
    ]
    docs_df = make_documents(
        spark,
        [
            (doc_id, f"{group} {generate_text(doc_id, 12)} {word.upper()}!")
            for doc_id, (group, word) in enumerate(cases)
        ],
    )

    def compute_accuracy(rank):
        model = toxicity.fit_toxicity(
            docs_df, make_labels(spark, list(enumerate(labels))[:900]), rank=rank
        )
        return np.mean(
            [
                (score > 0.5) == labels[doc_id]
                for doc_id, score in collect_sorted_rows(
                    toxicity.toxicity_scores(docs_df, model)
                )[900:]
            ]
        )

    assert compute_accuracy(rank=8) > 0.95 and compute_accuracy(rank=0) < 0.65


def test_quality_model_learns_structure_and_metadata_interaction(spark):
    cases = [
        (
            doc_id,
            generate_text(doc_id).replace(" ", " # " if doc_id % 2 else " "),
            ("code", "story")[doc_id // 2 % 2],
        )
        for doc_id in range(600)
    ]
    labels = [int(("#" in text) == (genre == "code")) for _, text, genre in cases]
    docs_df = make_documents(spark, cases).withColumnRenamed("source", "genre")
    model = quality_model.fit_quality(
        docs_df, make_labels(spark, list(enumerate(labels))[:400]), ["genre"]
    )
    assert all(
        (score > 0.5) == labels[doc_id]
        for doc_id, score in collect_sorted_rows(
            quality_model.quality_scores(docs_df, model)
        )[400:]
    )


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "recall"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.98),
        (queries.toxicity_scores, "toxic", 4, 2, 0.85),
    ],
)
def test_held_out_recall_and_false_positive_rate_on_sample(
    spark, query, label, folds, fold, recall
):
    folder = get_data_folder("0.1")
    predictions = {row["doc_id"]: row for row in collect_dicts(query(spark, folder))}
    assert len(predictions) == pq.read_metadata(f"{folder}/documents.parquet").num_rows
    for doc_id, row in predictions.items():
        assert row["held_out"] == (crc32(str(doc_id).encode()) % folds == fold)
        assert row["predicted"] == (row["score"] >= 0.3)
    held_out = [
        row
        for row in read_table(folder, "labels")
        if predictions[row["doc_id"]]["held_out"]
    ]
    positive_rates = [
        np.mean(
            [
                predictions[row["doc_id"]]["predicted"]
                for row in held_out
                if row[label] == true_class
            ]
        )
        for true_class in (0, 1)
    ]
    assert positive_rates[0] < 0.03 and positive_rates[1] > recall


def test_scores_ignore_held_out_labels_language_and_source(spark, tmp_path):
    folder = get_data_folder("0.001")
    docs = [
        row | {"lang": None, "source": "other"}
        for row in reversed(read_table(folder, "documents"))
    ]
    labels = [
        row
        | {"quality": row["quality"] ^ (crc32(str(row["doc_id"]).encode()) % 5 == 0)}
        for row in read_table(folder, "labels")
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    ) == collect_sorted_rows(queries.quality_scores(spark, folder))


@pytest.mark.parametrize(
    "sample",
    [SampleLimits(rows=40), SampleLimits(text_bytes=5000), SampleLimits(text_bytes=0)],
)
def test_training_sample_respects_limits(spark, monkeypatch, sample):
    monkeypatch.setattr(
        classifier,
        "fit_sample",
        lambda _, __, columns, *args, **kwargs: columns[0].to_pylist(),
    )
    texts = [generate_text(doc_id) for doc_id in range(300)]
    labels_df = make_labels(
        spark, [(doc_id, int(doc_id < 5)) for doc_id in range(1000)]
    )
    sampled_texts = toxicity.fit_toxicity(
        make_documents(spark, enumerate(texts)), labels_df, sample
    )
    assert (
        set(sampled_texts) <= set(texts)
        and len(sampled_texts) <= sample.rows
        and len("".join(sampled_texts).encode()) <= sample.text_bytes
    )
    assert set(texts[:5]) <= set(sampled_texts) or sample.rows > 40


@pytest.mark.parametrize("name", CLASSIFIERS)
@pytest.mark.parametrize(
    "labels", [[], [(999, 1)], [(999, 0), (999, 1), (1009, 0), (None, 1), (1003, None)]]
)
def test_scores_edge_cases_with_degenerate_labels(spark, name, labels):
    fit_fn, score_fn = CLASSIFIERS[name]
    docs_df = make_documents(spark, make_edge_case_records())
    actual = collect_sorted_rows(
        score_fn(docs_df, fit_fn(docs_df, make_labels(spark, labels)))
    )
    assert [(doc_id,) for doc_id, _ in actual] == sort_records(
        (doc_id,) for doc_id, _ in make_edge_case_records()
    )
    assert all(0 <= score <= 1 for _, score in actual)
    assert labels or [score for _, score in actual] == pytest.approx(
        [0.01 if name == "toxicity" else 0.99] * len(actual)
    )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_empty_input(spark, name):
    fit_fn, score_fn = CLASSIFIERS[name]
    docs_df = make_documents(spark, [])
    assert score_fn(docs_df, fit_fn(docs_df, make_labels(spark, [(1, 1)]))).count() == 0
