"""Toxicity scoring: a factorisation machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so an insult that co-occurs with
the name of a group can score higher than the sum of the two terms.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from commitlake.llm.arrays import Words, as_singleton_lists
from commitlake.llm.classifier import (
    SampleLimits,
    TextClassifier,
    fit_classifier,
    score,
)

THRESHOLD = 0.3
# Word prefixes of these lengths are also terms, so that inflections and compounds of a known insult are recognised.
STEM_LENGTHS = (4, 5)


def terms(texts: pa.Array) -> list[Words]:
    """Extract the lowercase alphanumeric tokens of each text and their prefix stems."""
    tokens = Words.between_spaces(texts).once_per_text()
    words = tokens.refine(
        Words.of(
            pc.split_pattern_regex(pc.utf8_lower(tokens.distinct), r"[^\pL\pM\pN]+")
        )
    )
    stems = (
        pc.utf8_slice_codeunits(words.distinct, 0, length) for length in STEM_LENGTHS
    )
    return [
        words,
        *(words.refine(Words.of(as_singleton_lists(stem))) for stem in stems),
    ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample: SampleLimits = SampleLimits(),
    rank: int = 8,
) -> TextClassifier:
    """Train a classifier on a bounded `sample` of the documents in `labels` (doc_id, label), where 1 means toxic.

    `rank` is the number of latent factors per term. If there are no usable labels, the model scores every text 0.01.
    """
    return fit_classifier(docs, labels, terms, (), sample, rank=rank, default=0.01)


def toxicity_scores(docs: DataFrame, model: TextClassifier) -> DataFrame:
    """Return `doc_id` and a `score` from 0 to 1 for every row, including duplicates and rows with a null id.

    Texts are not truncated. Null or empty text gets the same score as a text with no known terms.
    """
    return docs.select("doc_id", score(model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: TextClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged. Each row is scored on its own text only."""
    return docs.filter(score(model) < threshold)
