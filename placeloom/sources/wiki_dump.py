"""Load article importance scores from gzip-compressed SQL text dumps."""

from pyspark.sql import DataFrame, SparkSession

from placeloom import schemas
from placeloom.sources.copy_text import CopyBlocks
from placeloom.sources.extracts import UnreadableFileError
from placeloom.storage.scratch import stage_table

ARTICLE_TABLE = "wikipedia_article"
# Alternative names that a dump may use for columns in our schema.
COLUMN_SYNONYMS = {"lang": "language"}


def read_wiki_dump(
    spark: SparkSession, folder: str, table: str = ARTICLE_TABLE
) -> DataFrame:
    """Read the articles in `<folder>/*.sql.gz`, failing fast on a corrupt or truncated archive."""
    dump = CopyBlocks.read(spark, f"{folder}/*.sql.gz")
    if not dump.has(table):
        raise UnreadableFileError(f"{folder} holds no rows of {table}")
    return dump.rows([table], schemas.WIKI_ARTICLES, COLUMN_SYNONYMS)


def load_wiki_dump(spark: SparkSession, folder: str, target_path: str) -> DataFrame:
    """Overwrite the typed article table at `target_path`. An invalid archive leaves the table unchanged."""
    stage_table(read_wiki_dump(spark, folder), "articles").write.parquet(
        target_path, "overwrite"
    )
    return spark.read.schema(schemas.WIKI_ARTICLES).parquet(target_path)
