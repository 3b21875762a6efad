"""Pipeline that turns raw documents into packed training sequences.

It filters out toxic documents, removes exact and near duplicates, redacts PII, then tokenizes and
packs the result. Each stage takes (spark, docs, sf_dir), where `sf_dir` is the folder containing the
`documents` and `labels` tables, and processes the full output of the previous stage.

Every stage accepts nulls in any column, duplicate rows, extra columns and empty input. Null text is
treated as an empty string.
"""

from pyspark.sql import DataFrame, SparkSession

from commitlake import configure
from commitlake.llm import exact_dedup, packing, pii, queries, simhash, toxicity
from commitlake.llm.corpus import tokenizer_file
from commitlake.sources.scratch import new_folder, materialize, scratch_scope


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text is identical apart from whitespace."""
    configure(spark)
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate cluster (SimHash of 3-word shingles, Hamming distance <= 3)."""
    configure(spark)
    return simhash.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and update `n_chars` where the text changed. No documents are dropped."""
    configure(spark)
    return pii.redact(docs, pii.fit_span_model(docs), length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 4096-token sequence."""
    configure(spark)
    return queries.piece_checksums(
        packing.pack(docs, tokenizer_file(queries.PACKING_TOKENIZER))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the folder's documents. Each result is written under `spark.checkpoint.dir` and reread."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_folder(spark, name)
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), folder)
    return docs
