"""Model-based quality scoring: a factorisation machine over hashed words, structure statistics and metadata.

The three feature groups share one feature space, so the model can learn interactions between them.
For example, a high symbol ratio may indicate low quality only in combination with certain words.
"""

import math
from collections.abc import Sequence
from numbers import Real

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commitlake.llm.arrays import Words, as_singleton_lists, parent_indices
from commitlake.llm.classifier import (
    SampleLimits,
    TextClassifier,
    fit_classifier,
    score,
)

THRESHOLD = 0.3

# Each statistic is binarised into one feature per threshold: either "< threshold" or ">= threshold".
COUNT_THRESHOLDS = (1, 3, 6, 10, 15, 20, 25, 32, 50, 100, 300, 1000, 10000)
LENGTH_THRESHOLDS = (2, 3, 4, 5, 6, 7, 8, 10, 15, 30)
RATIO_THRESHOLDS = (0.01, 0.03, 0.06, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)

# Each pattern yields one statistic: the fraction of words that match it.
WORD_SHAPES = {
    "shouted": r"^[^\p{Ll}]*\p{Lu}[^\p{Ll}]*$",
    "with_symbol": r"[#*$%&|<>{}=_~^\\]",
    "with_digit": r"\pN",
    "without_letter": r"^\PL+$",
    "ending_sentence": r"[.?!]$",
}


def features(texts: pa.Array, *metadata: pa.Array) -> list[Words]:
    """Extract each text's words, its binarised structure statistics, and one feature per metadata column."""
    words = Words.between_spaces(texts)
    return [
        words,
        _encode_threshold_features(compute_structure_stats(texts, words)),
        *map(_encode_categorical_features, metadata),
    ]


def compute_structure_stats(
    texts: pa.Array, words: Words
) -> dict[str, tuple[np.ndarray, Sequence[float]]]:
    """Map each statistic's name to its per-text values and thresholds. All statistics are 0 for an empty text."""
    lines = Words.of(pc.split_pattern(texts, "\n"))
    n_words = np.diff(words.starts)
    n_lines = np.diff(lines.starts)

    def mean_per_text(distinct_word_values: pa.Array) -> np.ndarray:
        return words.sums(
            distinct_word_values.to_numpy(zero_copy_only=False)[words.codes]
        ) / n_words.clip(1)

    def duplicate_ratio(tokens: Words) -> np.ndarray:
        return np.diff(tokens.starts - tokens.once_per_text().starts) / np.diff(
            tokens.starts
        ).clip(1)

    is_consecutive_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(parent_indices(words.starts), prepend=-1) == 0
    )
    ratios = {
        name: mean_per_text(pc.match_substring_regex(words.distinct, pattern))
        for name, pattern in WORD_SHAPES.items()
    }
    ratios |= {
        "repeated_words": duplicate_ratio(words),
        "repeated_lines": duplicate_ratio(lines),
        "stutters": words.sums(is_consecutive_repeat) / n_words.clip(1),
    }
    return {
        "words": (n_words, COUNT_THRESHOLDS),
        "words_per_line": (n_words / n_lines.clip(1), COUNT_THRESHOLDS),
        "word_length": (
            mean_per_text(pc.utf8_length(words.distinct)),
            LENGTH_THRESHOLDS,
        ),
    } | {name: (ratio, RATIO_THRESHOLDS) for name, ratio in ratios.items()}


def _encode_threshold_features(
    statistics: dict[str, tuple[np.ndarray, Sequence[float]]],
) -> Words:
    names = [
        f"{name}{op}{threshold}"
        for name, (_, thresholds) in statistics.items()
        for threshold in thresholds
        for op in ("<", ">=")
    ]
    meets_threshold = np.hstack(
        [values[:, None] >= thresholds for values, thresholds in statistics.values()]
    )
    n_texts, n_thresholds = meets_threshold.shape
    return Words(
        pa.array(names),
        (2 * np.arange(n_thresholds) + meets_threshold).ravel(),
        np.arange(n_texts + 1) * n_thresholds,
    )


def _encode_categorical_features(values: pa.Array) -> Words:
    """Encode one feature per row. Numbers are binned by sign and magnitude; other values, including null, are used as is."""

    def to_category(value: object) -> str:
        return (
            f"{value < 0} 2^{math.frexp(value)[1]}"
            if isinstance(value, Real)
            else repr(value)
        )

    return Words.of(
        as_singleton_lists(pa.array(map(to_category, values.to_pylist()), pa.string()))
    )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    sample: SampleLimits = SampleLimits(),
    rank: int = 8,
) -> TextClassifier:
    """Train a classifier on a bounded `sample` of the documents in `labels` (doc_id, label), where 1 means good.

    `metadata` lists the columns of `docs` to use as features in addition to the text. If there are no
    usable labels, the model scores every text 0.99.
    """
    return fit_classifier(
        docs, labels, features, metadata, sample, rank=rank, default=0.99
    )


def quality_scores(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, including duplicates and rows with a null id.

    Texts are not truncated. Null text is scored as empty, and null metadata is a separate category.
    """
    return docs.select("doc_id", score(model).alias("score"))
