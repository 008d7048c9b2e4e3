"""Queries that run the corpus operators on full tables in a data directory and return row-level reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from placeloom.functions.sql import one_of
from placeloom.llm import exact_dedup, warc
from placeloom.llm.kernels.pii_labelers import DETERMINISTIC_KINDS
from placeloom.llm.license_texts import BASE_PHRASES, TEMPLATES
from placeloom.llm.licenses import LicenseScanner
from placeloom.llm.mixing import Mixture, assign_cyclic_weights
from placeloom.llm.near_dedup import NearDuplicateDetector
from placeloom.llm.packing import SequencePacker
from placeloom.llm.pii import PiiDetector
from placeloom.llm.quality_classifier import TextClassifier, score_quality
from placeloom.llm.quality_rules import RuleVerdicts
from placeloom.llm.token_store import TokenStore
from placeloom.llm.tokens import Vocabulary
from placeloom.sources.tables import table_path
from placeloom.storage.scratch import new_output_path, stage_table

SOURCE_WEIGHTS = (3, 1, 2)
# Small enough that longer pages are split into continuation records.
SEGMENT_BYTES = 8 << 10


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(sf_dir, "documents"))


def archive_pages(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and report each page's payload.

    Revisit records report the payload and page id of the response they reference.
    """
    out_dir = out_dir or new_output_path(spark, "warc")
    warc.WarcWriter(SEGMENT_BYTES).write(
        spark.read.parquet(table_path(sf_dir, "pages")), out_dir
    )
    records = warc.read_archives(spark, out_dir).selectExpr(
        f"BIGINT(fields['{warc.PAGE_ID_FIELD.lower()}']) AS page_id",
        "BIGINT(length(payload)) AS n_bytes",
        "sha1(payload) AS digest",
        "record_id",
        "record_type",
        "refers_to",
        "n_segments",
        "status",
    )
    return warc.resolve_revisits(
        stage_table(records, "records"), ["page_id", "n_bytes", "digest"]
    ).selectExpr(
        "page_id",
        "coalesce(n_bytes, original.n_bytes) AS payload_bytes",
        "coalesce(digest, original.digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
        "n_segments",
        "status",
    )


def report_pii_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report counts and a digest of each document's deterministic PII spans, plus all spans as a string."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span.kind.isin(*kinds))

    docs = read_documents(spark, sf_dir)
    return docs.select("doc_id", PiiDetector.fit(docs).spans().alias("found")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in DETERMINISTIC_KINDS
        ),
        sha2(format_spans(filter_spans(*DETERMINISTIC_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("found")).alias("spans"),
    )


def report_quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the weighted vote of the quality rules."""
    report = RuleVerdicts.of(read_documents(spark, sf_dir)).report()
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return report.select(*leading_columns, *report.drop(*leading_columns).columns)


def report_site_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's probability of good quality, based on its text and site.

    These documents have no URL, so `source` is used as the host and `lang` as the path.
    """
    docs = read_documents(spark, sf_dir)
    classifier = TextClassifier.fit(
        docs, spark.read.parquet(table_path(sf_dir, "labels"))
    )
    return score_quality(
        docs, classifier.evidence(), col("source"), col("lang"), classifier.good_share
    )


def store_token_ids(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each one back through the index and report it.

    Every row is reported with its own token ids, including duplicate rows and rows with a shared or null `doc_id`.
    """
    store = TokenStore.write(
        read_documents(spark, sf_dir),
        out_dir or new_output_path(spark, "tokens"),
        Vocabulary.load(),
    )
    return store.fetch(store.keys(spark)).selectExpr(
        "key AS doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def exact_copy_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and the document retained from that group."""
    return exact_dedup.label_duplicates(read_documents(spark, sf_dir))


def report_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster, using three-word shingles and at least 85% similarity."""
    return NearDuplicateDetector(shingle_words=3, min_percent=85).label(
        read_documents(spark, sf_dir)
    )


def report_packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document chunk's token id checksum and position in a packed sequence of at most 1024 tokens."""
    return pack_with_checksums(read_documents(spark, sf_dir)).drop("ids", "row_id")


def report_source_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many words `build_default_mixture` selects from each document."""
    return build_default_mixture(read_documents(spark, sf_dir)).report()


def report_license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each document's base phrase positions, and the license labels of base matches and of all matches."""
    is_base_phrase = one_of("one.template", map(TEMPLATES.index, BASE_PHRASES))
    scanned = LicenseScanner().scan(read_documents(spark, sf_dir))
    return scanned.selectExpr(
        "*", f"filter(matches, one -> {is_base_phrase}) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "BIGINT(size(base)) AS n_base",
        "array_min(base.start) AS first_word",
        "array_max(base.start) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    return (
        SequencePacker(Vocabulary.load())
        .pieces(docs)
        .selectExpr(
            "doc_id",
            "start",
            "length",
            "crc32(ids) AS ids_crc32",
            "doc_tokens",
            "sequence_id",
            "offset",
            "row_id",
            "ids",
        )
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture with cyclic source weights 3, 1, 2, a budget of 1.5x the corpus, and at most two copies."""
    return Mixture.of(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_copies=2
    )
