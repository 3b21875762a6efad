"""Queries that run the corpus operators on the tables in a data directory and return compact, verifiable results.

The directory contains `documents` (doc_id, text, lang, source, n_chars) and `labels` (doc_id, quality, toxic)
as Parquet. Vocabulary files are read from `tokenizer_dir`, which defaults to TOKENIZER_DIR.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from commitlake.llm import (
    bpe,
    chat,
    exact_dedup,
    licenses,
    packing,
    pii,
    quality_model,
    quality_rules,
    simhash,
    toxicity,
)
from commitlake.llm.classifier import TextClassifier
from commitlake.llm.corpus import tokenizer_file
from commitlake.llm.merges import read_vocabulary
from commitlake.session import configure

BYTE_RANKS = "byte_bpe_50k.tiktoken"
PACKING_TOKENIZER = "word_bpe_49k.json"

# Label -> (number of folds, index of the fold held out from training).
HOLDOUT_FOLDS = {"quality": (5, 0), "toxic": (4, 2)}
STRICT_KINDS = ("email", "ip", "card", "phone")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Configure the session and read `<data_dir>/<name>.parquet`."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical exact duplicate and the SHA-256 of its text without whitespace."""
    groups = exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of those matched by strict rules."""
    docs = read_table(spark, data_dir, "documents")
    strict_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(strict_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return pii.detect_pii(docs, pii.fit_span_model(docs)).select(
        "doc_id",
        *map(count_spans, STRICT_KINDS),
        sha2(format_spans(strict_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a fifth of the labels. `n_chars` is the only metadata feature."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_model.fit_quality(
        docs, _read_training_labels(spark, data_dir, "quality"), metadata=["n_chars"]
    )
    return _build_predictions(
        quality_model.quality_scores(docs, model), "quality", quality_model.THRESHOLD
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> TextClassifier:
    """Train the toxicity model on a data directory, holding out a quarter of the labels."""
    return toxicity.fit_toxicity(
        read_table(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity."""
    scores = toxicity.toxicity_scores(
        read_table(spark, data_dir, "documents"), toxicity_model(spark, data_dir)
    )
    return _build_predictions(scores, "toxic", toxicity.THRESHOLD)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules, with boilerplate detected per source."""
    return quality_rules.apply_rules(
        read_table(spark, data_dir, "documents"), host="source"
    ).drop("clean_text")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded text."""
    vocabulary = read_vocabulary(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    token_ids = col("token_ids")
    return bpe.round_trip(read_table(spark, data_dir, "documents"), vocabulary).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, base phrase positions, and highest span similarity as `score`."""
    base_spans = F.filter("spans", lambda span: span.base)

    def format_labels(spans: Column) -> Column:
        return array_join(sort_array(array_distinct(spans.label)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans.first_word).cast("long").alias("first_word"),
        array_max(base_spans.first_word).cast("long").alias("last_word"),
        format_labels(base_spans).alias("base_labels"),
        format_labels(col("spans")).alias("labels"),
        coalesce(array_max("spans.similarity"), lit(0.0)).alias("score"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def chat_round_trips(turns: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), decode each from its token ids and mask, and return the digests."""
    vocabulary = read_vocabulary(tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return chat.conversation_digests(
        chat.decode_chats(chat.format_chats(turns, vocabulary), vocabulary)
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each piece's position and the checksum of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    return piece_checksums(
        packing.pack(docs, tokenizer_file(PACKING_TOKENIZER, tokenizer_dir))
    ).drop("token_ids")


def piece_checksums(sequences: DataFrame) -> DataFrame:
    """Unpack sequences into document pieces, each with its `token_ids` and their CRC-32."""
    crc = crc32("token_ids").alias("ids_crc32")
    return packing.unpack_sequences(sequences).select(
        "doc_id",
        "start",
        "length",
        crc,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out(label: str) -> Column:
    n_folds, holdout_fold = HOLDOUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % n_folds == holdout_fold


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(label))
        .select("doc_id", col(label).alias("label"))
    )


def _build_predictions(scores: DataFrame, label: str, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out(label).alias("held_out"), "score", predicted
    )
