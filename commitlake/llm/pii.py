"""PII detection and redaction using weak supervision (Ratner et al., "Data Programming", 2016).

1. Pattern recognizers propose candidate spans, and regex, gazetteer and context labelers vote on each.
2. Spark counts vote patterns across the corpus. Expectation-maximisation uses those counts to
   estimate each labeler's reliability, and from that the probability that each pattern indicates PII.
3. These soft labels train a span classifier, which also uses shape, word and context features.

Emails, IPs, cards and phone numbers that pass a strict rule are marked `certain`. They act as known
positives during estimation and are always reported, bypassing the classifier. No text is shuffled or
written to intermediate storage.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    inline,
    length,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from commitlake.llm.arrays import sizes_to_offsets, parent_indices, text_udf
from commitlake.llm.corpus import wrap_in_struct
from commitlake.llm.factorization import FactorizationMachine, SparseRows, fit_machine
from commitlake.llm.pii_labelers import (
    RECOGNIZERS,
    KINDS,
    LABELERS,
    Candidate,
    extract_words,
)
from commitlake.sources.scratch import materialize, scratch_scope

SAMPLE_SPANS = 20_000
NUM_FEATURES = 1 << 17
THRESHOLD = 0.5
# Prior probability that a candidate is PII. Exceeding the threshold takes two positive votes of average reliability.
PRIOR = 0.1
# Reliabilities are smoothed towards this mean using pseudocounts: a constant plus a multiple of the observed votes.
EXPECTED_RELIABILITY = 0.82
IMAGINED_VOTES = 20
IMAGINED_SHARE = 2.0

_LABELED_CANDIDATE_TYPE = pa.struct(
    {
        "kind": pa.int32(),
        "certain": pa.bool_(),
        "votes": pa.list_(pa.int8()),
        "features": pa.list_(pa.int32()),
    }
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "score": pa.float64(),
    }
)
_SHAPE_PATTERNS = [
    (regex.compile(pattern), symbol)
    for pattern, symbol in ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]+", "9"))
]


@dataclass(frozen=True)
class SpanModel:
    """A span classifier and its labeler `reliabilities`, indexed by position in `KINDS` and `LABELERS`."""

    reliabilities: np.ndarray
    classifier: FactorizationMachine

    def spans(self, texts: pa.Array) -> pa.Array:
        candidates_per_text = list(_find_candidates(texts))
        uncertain = [
            c for candidates in candidates_per_text for c in candidates if not c.certain
        ]
        scores = iter(
            self.classifier.probabilities(
                _to_sparse_rows(
                    [_extract_features(c, _apply_labelers(c)) for c in uncertain]
                )
            )
        )
        scored = (
            [(*c[:4], 1.0 if c.certain else next(scores)) for c in candidates]
            for candidates in candidates_per_text
        )
        return pa.array(
            [_select_spans(text_spans) for text_spans in scored], pa.list_(_SPAN_TYPE)
        )

    def redacted(self, texts: pa.Array) -> pa.Array:
        """Return each text with its PII spans redacted, or null if none were detected."""
        pairs = zip(texts, self.spans(texts).to_pylist())
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )


def fit_span_model(docs: DataFrame, sample_size: int = SAMPLE_SPANS) -> SpanModel:
    """Estimate labeler reliabilities from all candidates in `docs` and fit the classifier on up to `sample_size`.

    The sample is stratified about equally across vote patterns so that rare kinds are represented.
    """
    pattern_cols = ["kind", "certain", "votes"]
    with scratch_scope(docs.sparkSession):
        labeled = materialize(
            docs.select(
                inline(
                    text_udf(
                        _label_candidates,
                        from_arrow_type(pa.list_(_LABELED_CANDIDATE_TYPE)),
                    )("text")
                )
            )
        )
        # Kinds and labelers are fixed, so there are at most a few thousand patterns regardless of corpus size.
        counts = materialize(labeled.groupBy(*pattern_cols).count())
        sample_key = col("count") * pmod(xxhash64("features"), lit(1 << 32)).cast(
            "double"
        )
        ranked = (
            labeled.distinct()
            .join(broadcast(counts), pattern_cols)
            .orderBy(sample_key, "features", *pattern_cols)
        )
        patterns = counts.orderBy(*pattern_cols).toArrow()
        sample = ranked.limit(sample_size).toArrow()
    reliabilities = estimate_reliabilities(
        *_to_pattern_arrays(patterns), patterns["count"].to_numpy()
    )
    kinds, certain, votes = _to_pattern_arrays(sample)
    sampled_patterns = np.column_stack([kinds, certain, votes])
    _, strata, stratum_sizes = np.unique(
        sampled_patterns, axis=0, return_inverse=True, return_counts=True
    )
    targets = compute_posteriors(reliabilities, kinds, certain, votes)
    features = _to_sparse_rows(sample["features"].to_pylist())
    return SpanModel(
        reliabilities,
        fit_machine(
            features,
            NUM_FEATURES,
            targets,
            stratum_sizes[strata] ** -0.75,
            rank=0,
            penalty=1e-4,
        ),
    )


def detect_pii(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Return `doc_id` and PII `spans` for every row, including duplicates and null ids.

    Each span has `kind`, `start` and exclusive `end` in code points, `certain` and `score`. Spans are sorted
    in `KINDS` order, then by start. Null or empty text has no spans. Runtime is linear in text length.
    """
    return docs.select(
        "doc_id",
        text_udf(model.spans, from_arrow_type(pa.list_(_SPAN_TYPE)))("text").alias(
            "spans"
        ),
    )


def redact(
    docs: DataFrame, model: SpanModel, length_column: str | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder such as <EMAIL>, merging overlapping spans.

    If `docs` contains `length_column`, it is updated for redacted rows. Rows without PII,
    including those with null text, are returned unchanged.
    """
    redacted = col("redacted")
    updated_row = col("row").withField("text", redacted)
    if length_column in docs.columns:
        updated_row = updated_row.withField(
            length_column, length(redacted).cast(docs.schema[length_column].dataType)
        )
    wrapped = wrap_in_struct(docs, redacted=text_udf(model.redacted, "string")("text"))
    return wrapped.select(
        inline(array(when(redacted.isNull(), col("row")).otherwise(updated_row)))
    )


def estimate_reliabilities(
    kinds: np.ndarray, certain: np.ndarray, votes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Estimate the probability that a vote is correct, per kind and labeler, from vote pattern `counts`.

    The E-step computes posteriors under the current reliabilities; the M-step measures each labeler's
    agreement with them (Dawid and Skene, 1979). The class prior is uniform here, so reliabilities are
    driven only by agreement and conflict between votes, and a lone vote has no effect.
    """
    reliabilities = np.full((len(KINDS), votes.shape[1]), EXPECTED_RELIABILITY)
    counts_by_kind = (kinds == np.arange(len(KINDS))[:, None]) * counts.astype(float)
    total_votes = counts_by_kind @ np.abs(votes)
    pseudocounts = IMAGINED_VOTES + IMAGINED_SHARE * total_votes
    for _ in range(200):
        posteriors = compute_posteriors(
            reliabilities, kinds, certain, votes, prior=0.5
        )[:, None]
        correct_votes = counts_by_kind @ (
            posteriors * (votes > 0) + (1 - posteriors) * (votes < 0)
        )
        reliabilities, previous = (
            correct_votes + EXPECTED_RELIABILITY * pseudocounts
        ) / (total_votes + pseudocounts), reliabilities
        if np.abs(reliabilities - previous).max() < 1e-7:
            break
    return reliabilities


def compute_posteriors(
    reliabilities: np.ndarray,
    kinds: np.ndarray,
    certain: np.ndarray,
    votes: np.ndarray,
    prior: float = PRIOR,
) -> np.ndarray:
    """Return the posterior probability of PII for each vote pattern, assuming conditionally independent votes."""
    log_odds = np.log(reliabilities / (1 - reliabilities))
    posterior_odds = prior / (1 - prior) * np.exp((votes * log_odds[kinds]).sum(axis=1))
    return np.where(certain, 1.0, posterior_odds / (1 + posterior_odds))


def _to_pattern_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    votes = pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(LABELERS))
    return table["kind"].to_numpy(), table["certain"].to_numpy(), votes


def _find_candidates(texts: pa.Array) -> Iterator[list[Candidate]]:
    """Yield each text's candidates, deduplicated by kind and span. Earlier recognizers take precedence."""
    trigger_masks = [
        pc.match_substring_regex(texts, recognizer.trigger).to_pylist()
        for recognizer in RECOGNIZERS
    ]
    for text, *trigger_flags in zip(texts.to_pylist(), *trigger_masks):
        candidates = {}
        for recognizer, is_triggered in zip(RECOGNIZERS, trigger_flags):
            for candidate in recognizer.find(text) if is_triggered else ():
                candidates.setdefault(candidate[:3], candidate)
        yield list(candidates.values())


def _apply_labelers(candidate: Candidate) -> list[int]:
    return [labeler(candidate) for labeler in LABELERS]


def _label_candidates(texts: pa.Array) -> pa.Array:
    def label_candidate(candidate: Candidate) -> tuple:
        votes = _apply_labelers(candidate)
        return (
            KINDS.index(candidate.kind),
            candidate.certain,
            votes,
            _extract_features(candidate, votes),
        )

    return pa.array(
        [
            list(map(label_candidate, candidates))
            for candidates in _find_candidates(texts)
        ],
        pa.list_(_LABELED_CANDIDATE_TYPE),
    )


def _extract_features(candidate: Candidate, votes: Sequence[int]) -> list[int]:
    shape = candidate.value
    for pattern, symbol in _SHAPE_PATTERNS:
        shape = pattern.sub(symbol, shape)
    kind_features = [
        f"certain {candidate.certain}",
        f"shape {shape[:12]}",
        f"length {len(candidate.value).bit_length()}",
        f"votes {votes}",
        *(
            f"vote {labeler_index} {vote}"
            for labeler_index, vote in enumerate(votes)
            if vote
        ),
        *(f"word {word}" for word in extract_words(candidate.value)[:3]),
        *(f"before {word}" for word in extract_words(candidate.before)[-2:]),
        *(f"after {word}" for word in extract_words(candidate.after)[:1]),
    ]
    feature_names = [
        f"balance {sum(votes)}",
        *(f"{candidate.kind} {name}" for name in kind_features),
    ]
    return [crc32(name.encode()) % NUM_FEATURES for name in feature_names]


def _to_sparse_rows(features: Sequence[Sequence[int]]) -> SparseRows:
    columns = np.array([feature for row in features for feature in row], np.int64)
    return SparseRows(
        len(features),
        parent_indices(sizes_to_offsets([len(row) for row in features])),
        columns,
        np.ones(len(columns)),
    )


def _select_spans(spans: Sequence[tuple]) -> list[tuple]:
    """Return all `certain` spans, plus those above the threshold that are not contained in another selected span."""
    selected, max_end = [], 0
    for kind, start, end, certain, score in sorted(
        spans, key=lambda span: (span[1], -span[2], -span[4])
    ):
        if certain or (score > THRESHOLD and end > max_end):
            selected.append((kind, start, end, certain, score))
            max_end = max(max_end, end)
    return sorted(selected, key=lambda span: KINDS.index(span[0]))


def _redact_spans(text: str, spans: Sequence[dict]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"<{span['kind'].upper()}>"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
