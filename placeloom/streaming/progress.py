"""Monitor long extraction runs with windowed counts of written objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, window
from pyspark.sql.streaming import DataStreamWriter

from placeloom import schemas

WINDOW_DURATION = "10 minutes"
PROGRESS_SCHEMA = schemas.columns(
    country_code=schemas.TEXT,
    object_type=schemas.TEXT,
    window_start=schemas.TIME,
    n_rows=schemas.LONG,
    max_internal_id=schemas.LONG,
)


def write_windowed_counts(
    objects: DataFrame, table_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Maintain a table of row counts per country, object type and `updated_at` window.

    There is no watermark, so late rows are always counted. The state and the table grow with
    extraction time rather than row count, and the table is overwritten after each batch.
    """
    counts = objects.groupBy(
        "country_code", "object_type", window("updated_at", WINDOW_DURATION)
    ).agg(count("*").alias("n_rows"), F.max("internal_id").alias("max_internal_id"))

    def write_batch(all_counts: DataFrame, batch_id: int) -> None:
        all_counts.write.parquet(table_dir, "overwrite")

    progress_df = counts.selectExpr("*", "window.start AS window_start").selectExpr(
        *PROGRESS_SCHEMA.names
    )
    return (
        progress_df.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
