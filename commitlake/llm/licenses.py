"""License detection using n-gram matching and diagonal voting.

Word trigrams from each document are hashed and joined to their positions in the license templates.
Each match votes for its *diagonal* (document position minus template position), so all votes from an
exact copy land on one diagonal. Insertions and deletions shift the rest of a passage to a nearby
diagonal, so nearby diagonals are merged. Each merged span is then aligned word by word with its template.

Matches include a small context window, so spans can be verified without rereading the documents.
The full text is read once and never shuffled.
"""

import re
from collections.abc import Callable, Sequence
from difflib import SequenceMatcher
from math import inf
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    greatest,
    inline_outer,
    lag,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from commitlake.llm.corpus import ids_and_texts
from commitlake.llm.license_templates import TEMPLATES, Template
from commitlake.sources.scratch import materialize

# Word separators, applied after lowercasing A-Z: all non-alphanumeric ASCII characters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3
CONTEXT_WORDS = 5
# Diagonals within this distance are merged regardless of template length.
MIN_DRIFT = 8
MIN_SIMILARITY = 0.8
# Caps the size of the broadcast templates. Large enough for several hundred full license texts.
MAX_GRAMS = 1_000_000

_ALIGNMENT_TYPE = pa.struct(
    {"first_word": pa.int32(), "last_word": pa.int32(), "similarity": pa.float64()}
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return `doc_id`, `n_words` and license `spans` for every row, including duplicates and null ids.

    Each span has a zero-based `first_word` and `last_word`, a `label`, its `similarity` to the template,
    and a `base` flag for exact matches of a base template. Null or empty text has no words or spans.
    """
    matches = materialize(
        _match_ngrams(
            ids_and_texts(docs), _build_template_ngrams(docs.sparkSession, templates)
        )
    )
    diagonals = _count_diagonal_votes(matches.where("template IS NOT NULL"))
    spans = _verify_spans(
        _merge_diagonals(diagonals, min_similarity), templates, min_similarity
    )
    spans_by_doc = spans.groupBy("key").agg(
        sort_array(collect_list("span")).alias("spans")
    )
    joined = matches.where("n_words IS NOT NULL").join(spans_by_doc, "key", "left")
    return joined.select(
        "key.doc_id",
        col("n_words").cast("long"),
        coalesce("spans", array()).alias("spans"),
    )


def _words(text: str) -> list[str]:
    return [
        word for word in re.split(SEPARATORS, text.encode().lower().decode()) if word
    ]


def _build_template_ngrams(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    """Return one row per distinct template n-gram (`gram`), with its hash and occurrences (`places`)."""
    occurrences = {}
    for template_id, template in enumerate(templates):
        words = _words(template.text)
        if len(words) < GRAM_WORDS:
            raise ValueError(f"a template needs {GRAM_WORDS} words: {template.text!r}")
        for pos in range(num_ngrams := len(words) - GRAM_WORDS + 1):
            occurrences.setdefault(tuple(words[pos : pos + GRAM_WORDS]), []).append(
                (template_id, pos, num_ngrams)
            )
    if sum(map(len, occurrences.values())) > MAX_GRAMS:
        raise ValueError(
            f"the templates have over {MAX_GRAMS} words; scan for them in several passes"
        )
    occurrence_type = pa.struct(
        {
            "template": pa.int32(),
            "template_at": pa.int32(),
            "template_grams": pa.int32(),
        }
    )
    schema = pa.schema(
        {"gram": pa.list_(pa.string()), "places": pa.list_(occurrence_type)}
    )
    ngrams = spark.createDataFrame(
        pa.table([list(occurrences), list(occurrences.values())], schema)
    )
    return ngrams.withColumn("gram_hash", xxhash64("gram"))


def _match_ngrams(docs: DataFrame, ngrams: DataFrame) -> DataFrame:
    """Return one row per matching pair of document and template positions, plus one `n_words` row per document."""
    lowercased = translate("text", ascii_uppercase, ascii_lowercase)
    key = struct("doc_id", xxhash64("text").alias("content"))
    tokenized = docs.select(
        key.alias("key"), array_remove(split(lowercased, SEPARATORS), "").alias("words")
    )
    # Position -1 is a sentinel for the document-level row; no n-gram starts there.
    last_pos = greatest(size("words") - GRAM_WORDS, lit(-1))
    positions = tokenized.withColumn("at", explode(sequence(lit(-1), last_pos)))
    pos = col("at")
    hashed = positions.withColumn(
        "gram_hash", xxhash64(*(get("words", pos + i) for i in range(GRAM_WORDS)))
    )
    # Whole-stage codegen fuses these steps, so the exploded rows share the words array without copying it.
    joined = hashed.join(broadcast(ngrams), "gram_hash", "left").where(
        (pos < 0) | col("gram").isNotNull()
    )

    context_start = greatest(pos - CONTEXT_WORDS, lit(0))
    is_match = when(pos >= 0, F.slice("words", pos + 1, GRAM_WORDS) == col("gram"))
    context_words = F.slice(
        "words", context_start + 1, pos - context_start + GRAM_WORDS + CONTEXT_WORDS
    )
    return joined.select(
        "key",
        "at",
        when(pos < 0, size("words")).alias("n_words"),
        when(
            is_match, struct(context_start.alias("at"), context_words.alias("words"))
        ).alias("context"),
        when(is_match, col("places")).alias("places"),
    ).select("key", "at", "n_words", "context", inline_outer("places"))


def _count_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Count deduplicated votes per diagonal. The count never exceeds the template's n-gram count.

    An n-gram that occurs several times in a template votes only for the diagonals with the most matches.
    """
    deduped = (
        matches.distinct()
        .repartition("key", "template")
        .withColumn("diagonal", col("at") - col("template_at"))
    )
    counted = deduped.withColumn(
        "strength", count("*").over(Window.partitionBy("key", "template", "diagonal"))
    )
    with_max = counted.withColumn(
        "strongest", F.max("strength").over(Window.partitionBy("key", "template", "at"))
    )
    best_matches = with_max.where("strength = strongest")
    diagonals = best_matches.groupBy(
        "key", "template", "template_grams", "diagonal"
    ).agg(
        F.min("template_at").alias("template_at"),
        collect_set("context").alias("contexts"),
    )
    return diagonals.withColumn("votes", size("contexts"))


def _merge_diagonals(diagonals: DataFrame, min_similarity: float) -> DataFrame:
    """Merge nearby diagonals into candidate spans.

    The *drift* is the number of words that can be inserted into a passage while still meeting `min_similarity`.
    Diagonals within that distance of each other form a band. Each band is split, in document order, wherever
    the template position resets to within the drift of its start, so repeated phrases yield separate spans.
    """

    def assign_group_ids(same_group: Column, window: WindowSpec) -> Column:
        return F.sum(when(same_group, 0).otherwise(1)).over(window)

    diagonal = col("diagonal")
    template_pos = col("template_at")
    num_words = col("template_grams") + GRAM_WORDS - 1
    drift = greatest(
        ceil(num_words * (1 / min_similarity - 1 if min_similarity > 0 else inf)),
        lit(MIN_DRIFT),
    )
    band_window = Window.partitionBy("key", "template").orderBy(diagonal)
    span_window = Window.partitionBy("key", "template", "band").orderBy(
        diagonal + template_pos, diagonal
    )
    with_band = diagonals.withColumn(
        "band",
        assign_group_ids(
            diagonal - lag(diagonal).over(band_window) <= drift, band_window
        ),
    )
    same_span = (template_pos > lag(template_pos).over(span_window)) | (
        template_pos > drift
    )
    with_span = with_band.withColumn("span", assign_group_ids(same_span, span_window))
    return with_span.groupBy("key", "template", "template_grams", "band", "span").agg(
        F.sum("votes").alias("votes"),
        F.min(when(col("votes") == col("template_grams"), col("diagonal"))).alias(
            "verbatim_at"
        ),
        flatten(collect_list("contexts")).alias("contexts"),
    )


def _verify_spans(
    spans: DataFrame, templates: Sequence[Template], min_similarity: float
) -> DataFrame:
    """Build the `span` struct for candidates that meet `min_similarity` and contain their template's anchors."""
    # Each changed word removes at most GRAM_WORDS votes.
    max_missing_votes = (
        GRAM_WORDS * (1 - min_similarity) * (col("template_grams") + GRAM_WORDS - 1)
    )
    candidates = spans.where(col("votes") >= col("template_grams") - max_missing_votes)
    aligned = candidates.withColumn(
        "found", _make_alignment_udf(templates)("template", "verbatim_at", "contexts")
    )
    label = lit([template.label for template in templates])[col("template")]
    is_base = (
        lit([template.base for template in templates])[col("template")]
        & col("verbatim_at").isNotNull()
    )
    span = struct(
        "found.first_word",
        "found.last_word",
        label.alias("label"),
        "found.similarity",
        is_base.alias("base"),
    )
    return aligned.select(
        "key", when(col("found.similarity") >= min_similarity, span).alias("span")
    )


def _make_alignment_udf(templates: Sequence[Template]) -> Callable[..., Column]:
    """Build the span alignment UDF. Exact matches skip alignment, as n-gram matching already compared every word."""
    template_words = [_words(template.text) for template in templates]
    anchors = [
        [" ".join(["", *_words(anchor), ""]) for anchor in template.anchors]
        for template in templates
    ]

    def align(
        template_ids: pa.Array, verbatim_starts: pa.Array, contexts: pa.Array
    ) -> pa.Array:
        alignments = [
            (
                _align(
                    template_words[template_id],
                    anchors[template_id],
                    span_contexts.as_py(),
                )
                if start is None
                else (start, start + len(template_words[template_id]) - 1, 1.0)
            )
            for template_id, start, span_contexts in zip(
                template_ids.to_pylist(), verbatim_starts.to_pylist(), contexts
            )
        ]
        return pa.array(alignments, _ALIGNMENT_TYPE)

    return arrow_udf(align, from_arrow_type(_ALIGNMENT_TYPE))


def _align(
    template_words: list[str], anchors: list[str], contexts: list[dict]
) -> tuple[int, int, float]:
    """Align a passage with a template and return the first and last aligned word positions and the similarity.

    Similarity is the aligned word count divided by the longer of the span and the template, or 0 if an
    anchor is missing. Words outside every context window count as mismatches.
    """
    words_by_pos = {
        pos: word
        for context in contexts
        for pos, word in enumerate(context["words"], context["at"])
    }
    offset = min(words_by_pos)
    passage = [
        words_by_pos.get(pos, "") for pos in range(offset, max(words_by_pos) + 1)
    ]
    *blocks, _ = SequenceMatcher(
        None, passage, template_words, autojunk=False
    ).get_matching_blocks()
    start = blocks[0].a
    end = blocks[-1].a + blocks[-1].size
    similarity = sum(block.size for block in blocks) / max(
        end - start, len(template_words)
    )
    span_text = " ".join(["", *passage[start:end], ""])
    return (
        offset + start,
        offset + end - 1,
        similarity if all(anchor in span_text for anchor in anchors) else 0.0,
    )
