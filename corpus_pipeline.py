"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes the session, the previous stage's output and the data directory. Its result is
written as Parquet to the cluster's shared directory and read back by the next stage. A stage's
scratch data is released as soon as its result is written.
"""

from pyspark.sql import DataFrame, SparkSession

from placeloom.llm.exact_dedup import drop_exact_duplicates
from placeloom.llm.near_dedup import NearDuplicateDetector
from placeloom.llm.quality_rules import RuleVerdicts
from placeloom.llm.queries import (
    pack_with_checksums,
    read_documents,
    build_default_mixture,
)
from placeloom.storage.scratch import scratch_scope, create_temporary_folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "2m"


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit the Arrow batch size unless already configured, as the JVM and Python hold several copies of a batch."""
    spark.conf.set(
        ARROW_BATCH_SETTING, spark.conf.get(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules. Null and empty texts are dropped; duplicate rows are treated alike."""
    return RuleVerdicts.of(docs).kept()


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping a single row with the largest id. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id per near-duplicate cluster (80% similarity on five-word shingles).

    Rows with no words or no id never match and are always kept. Duplicate rows are kept or dropped together.
    """
    _set_default_batch_size(spark)
    return NearDuplicateDetector(shingle_words=5, min_percent=80).drop(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to the source mixture, preserving its id.

    Rows with no words are dropped, null is a separate source, and duplicate rows are all counted and sampled alike.
    """
    return build_default_mixture(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 1024 tokens and return each chunk's token ids and position.

    Every copy of a document is packed, distinguished by `row_id`. A null or empty text yields a single end token.
    """
    _set_default_batch_size(spark)
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks.

    Texts are read in full. All stages but the last preserve extra columns. Empty input yields empty output.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = create_temporary_folder(spark, name).path
        with scratch_scope(spark):
            (result := stage(spark, docs, sf_dir)).write.parquet(path, "append")
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
