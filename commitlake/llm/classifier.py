"""Text classifiers: a factorisation machine over hashed features, fitted on a bounded sample and run on all rows.

A *featuriser* takes a batch of texts and any metadata columns, and returns feature groups, each a
`Words` holding the feature names of every text. Names are hashed to 64 bits, and a model keeps at
most `MAX_FEATURES` hashes. With so few hashes kept, the many rare words of a corpus almost never
collide with an informative feature, as they would in a fixed-size table of hash buckets.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64
from xxhash import xxh64_intdigest

from commitlake.llm.arrays import Words, parent_indices, slice_texts, text_udf
from commitlake.llm.corpus import text_or_empty
from commitlake.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from commitlake.operators.joins import union_all
from commitlake.sources.scratch import materialize, scratch_scope

Featuriser = Callable[..., Sequence[Words]]

MAX_FEATURES = 1 << 14
FIT_SLICE_BYTES = 1 << 20
# Number of standard errors by which a feature's two class frequencies must differ for it to count as informative.
SIGNIFICANCE = 3.0


@dataclass(frozen=True)
class SampleLimits:
    """Upper bounds on the training sample: labelled rows, half per class, and total bytes of their full texts."""

    rows: int = 8000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class _Hashed:
    """One hashed feature group for `count` texts. Text `row[i]` has the feature `hashes[code[i]]`."""

    count: int
    hashes: np.ndarray
    row: np.ndarray
    code: np.ndarray

    @classmethod
    def of(cls, features: Words, seed: int) -> "_Hashed":
        names = features.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
        feature_sets = features.once_per_text()
        hashes = np.fromiter(
            (xxh64_intdigest(name, seed) for name in names), np.uint64, len(names)
        )
        return cls(
            len(feature_sets.starts) - 1,
            hashes,
            parent_indices(feature_sets.starts).astype(np.int32),
            feature_sets.codes,
        )

    def entries(
        self, known_hashes: np.ndarray, salience: np.ndarray, row_offset: int = 0
    ) -> tuple[np.ndarray, ...]:
        """Return the features found in `known_hashes` as sparse COO arrays: rows, columns and values.

        Each text's features are L2-normalised, except that an informative feature's value is at least
        its salience, regardless of text length.
        """
        indices = np.searchsorted(known_hashes, self.hashes)
        is_known = np.searchsorted(known_hashes, self.hashes, "right") > indices
        entry_mask = is_known[self.code]
        # Sort the entries so that a text's floating-point sums are bit-identical in any batch.
        sorted_keys = np.sort(
            self.row[entry_mask].astype(np.int64) << 32 | indices[self.code[entry_mask]]
        )
        row = (sorted_keys >> 32).astype(np.int32)
        column = sorted_keys.astype(np.int32)
        inverse_norms = np.bincount(self.row, minlength=self.count).clip(1) ** -0.5
        return (
            row + row_offset,
            column,
            np.maximum(inverse_norms[row], salience[column]),
        )


@dataclass(frozen=True)
class TextClassifier:
    """A fitted model: its sorted feature `hashes`, their `salience`, and the factorisation machine over them."""

    featurise: Featuriser
    metadata: tuple[str, ...]
    hashes: np.ndarray
    salience: np.ndarray
    machine: FactorizationMachine

    def probabilities(self, texts: pa.Array, *metadata: pa.Array) -> pa.Array:
        entries = [
            group.entries(self.hashes, self.salience)
            for group in _hash_features(self.featurise, texts, *metadata)
        ]
        return pa.array(
            self.machine.probabilities(
                SparseRows(len(texts), *map(np.concatenate, zip(*entries)))
            )
        )


def score(model: TextClassifier) -> Column:
    """Predict the probability of label 1 from a row's full `text` and the model's metadata columns, with no shuffle."""
    return text_udf(model.probabilities, "double")(text_or_empty(), *model.metadata)


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    featurise: Featuriser,
    metadata: Sequence[str],
    limits: SampleLimits,
    **fit_params,
) -> TextClassifier:
    """Fit on a sample of the documents labelled 0 or 1 in `labels` (doc_id, label); `fit_params` go to `fit_sample`.

    Null ids and other labels are ignored. A text that is labelled several times counts once, as 1 if any label is 1.
    """
    with scratch_scope(docs.sparkSession):
        valid_labels = (
            labels.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("label").cast("int").alias("label"))
        )
        matched_labels = materialize(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        label_counts = dict(matched_labels.groupBy("label").count().collect())
        sampled_labels = union_all(
            matched_labels.filter(col("label") == label)
            .orderBy(xxhash64("doc_id"))
            .limit(limits.rows // 2)
            for label in (0, 1)
        )
        input_cols = [
            text_or_empty().alias("text"),
            *(docs[name].alias(f"input_{n}") for n, name in enumerate(metadata)),
        ]
        labelled = (
            docs.select("doc_id", *input_cols)
            .join(broadcast(sampled_labels), "doc_id")
            .drop("doc_id")
        )
        deduplicated = labelled.groupBy(*labelled.drop("label").columns).agg(
            F.max("label").alias("label")
        )
        *columns, targets = (
            column.combine_chunks()
            for column in _collect_sample(deduplicated, limits).columns
        )
    class_sizes = np.array([label_counts.get(0, 0), label_counts.get(1, 0)])
    return fit_sample(
        featurise, metadata, columns, targets.to_numpy(), class_sizes, **fit_params
    )


def _collect_sample(rows: DataFrame, limits: SampleLimits) -> pa.Table:
    """Collect as many of the distinct rows as `limits` allows, in a deterministic pseudorandom order."""
    with_sizes = materialize(
        rows.select(
            "*",
            xxhash64(*rows.columns).alias("draw"),
            octet_length("text").alias("bytes"),
        )
    )
    eligible = with_sizes.filter(col("bytes") <= limits.text_bytes)
    sort_keys, sizes = (
        eligible.select("draw", "bytes")
        .orderBy("draw")
        .limit(limits.rows)
        .toArrow()
        .columns
    )
    selected_keys = sort_keys.to_numpy()[
        np.cumsum(sizes.to_numpy(), dtype=np.int64) <= limits.text_bytes
    ]
    sample = (
        eligible.filter(col("draw") <= int(selected_keys[-1]))
        if len(selected_keys)
        else eligible.limit(0)
    )
    return sample.toArrow().sort_by("draw").select(rows.columns)


def fit_sample(
    featurise: Featuriser,
    metadata: Sequence[str],
    columns: Sequence[pa.Array],
    targets: np.ndarray,
    class_sizes: np.ndarray,
    rank: int = 8,
    penalty: float = 1e-4,
    default: float = 0.5,
) -> TextClassifier:
    """Fit on text and metadata `columns` sampled from two classes of the given sizes.

    If the sample is empty, every text scores `default`.
    """
    groups = [
        (row_slice.start, group)
        for row_slice in slice_texts(columns[0], FIT_SLICE_BYTES)
        for group in _hash_features(
            featurise, *(column[row_slice] for column in columns)
        )
    ]
    hashes, salience = _select_features(groups, targets)
    entries = []
    while groups:
        row_offset, group = groups.pop(0)
        entries.append(group.entries(hashes, salience, row_offset))
    rows = SparseRows(len(targets), *map(np.concatenate, zip(*entries)))
    sample_weights = (class_sizes / np.bincount(targets, minlength=2).clip(1))[targets]
    model = fit_machine(rows, len(hashes), targets, sample_weights, rank, penalty)
    if not len(targets):
        model.bias[0] = np.log(default / (1 - default))
    return TextClassifier(featurise, tuple(metadata), hashes, salience, model)


def _hash_features(featurise: Featuriser, *columns: pa.Array) -> list[_Hashed]:
    return [
        _Hashed.of(features, group_index)
        for group_index, features in enumerate(featurise(*columns))
    ]


def _select_features(
    groups: Sequence[tuple[int, _Hashed]], targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted hashes and salience of informative features and of frequent ones, which may interact pairwise."""
    hashes = np.sort(np.concatenate([group.hashes for _, group in groups]))
    hashes = np.delete(hashes, np.flatnonzero(hashes[1:] == hashes[:-1]))
    counts = np.zeros((len(hashes), 2), np.int32)
    for row_offset, group in groups:
        class_counts = np.bincount(
            group.code * 2 + targets[group.row + row_offset],
            minlength=2 * len(group.hashes),
        )
        counts[np.searchsorted(hashes, group.hashes)] += class_counts.reshape(-1, 2)
    is_repeated = counts.sum(axis=1) >= 2
    hashes = hashes[is_repeated]
    counts = counts[is_repeated]
    salience = _salience(counts, np.bincount(targets, minlength=2))
    doc_freq = counts.sum(axis=1)
    candidates = np.flatnonzero((salience > 0) | (doc_freq >= len(targets) / 50))
    selected = np.sort(
        candidates[
            np.argsort(
                -(salience[candidates] + 0.01) * doc_freq[candidates], kind="stable"
            )[:MAX_FEATURES]
        ]
    )
    return hashes[selected], salience[selected]


def _salience(counts: np.ndarray, class_sizes: np.ndarray) -> np.ndarray:
    """Compute the log ratio of each feature's two class frequencies, shrunk towards 0 the less significant it is.

    Scaling features by it (Wang and Manning, "Baselines and Bigrams", 2012) prevents overfitting to
    incidental words when there are only a few hundred examples.
    """
    if not class_sizes.all():
        return np.zeros(len(counts))
    class_priors = class_sizes / class_sizes.sum()
    observed = np.stack([counts, class_sizes - counts])
    expected = observed.sum(axis=2, keepdims=True) * class_priors
    g_statistic = 2 * (
        observed * np.log(observed.clip(1e-9) / expected.clip(1e-9))
    ).sum(axis=(0, 2))
    rates = (counts + class_priors) / (class_sizes + class_priors)
    log_ratio = np.abs(np.log(rates[:, 1] / rates[:, 0]))
    return (
        log_ratio / 2 * (1 - SIGNIFICANCE / np.sqrt(g_statistic.clip(SIGNIFICANCE**2)))
    )
