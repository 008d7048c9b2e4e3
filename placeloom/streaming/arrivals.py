"""Helpers for reading file streams and processing all available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, files_per_batch: int = 1000
) -> DataFrame:
    """Read the Parquet files added to a folder as a streaming DataFrame."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data and stop. The next call resumes from the checkpoint."""
    writer.trigger(availableNow=True).start().awaitTermination()


def unique_batch_name(batch_df: DataFrame, batch_id: int) -> str:
    """Return a batch name that is stable across replays and unique across streaming queries."""
    return f"{batch_df.sparkSession.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}"
