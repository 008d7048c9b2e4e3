"""Flag name changes while a reload is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from placeloom import countries
from placeloom.plans.validation.flags import FlagTable
from placeloom.plans.validation.names import detect_incremental_changes
from placeloom.streaming.arrivals import unique_batch_name


def flag_streaming_name_changes(
    objects: DataFrame, stored_df: DataFrame, flags: FlagTable, checkpoint_dir: str
) -> DataStreamWriter:
    """Append a flag for each incoming name that differs from the stored one.

    Only countries present in the batch are read from the store. The join is stateless, so late rows
    are never dropped. Each batch is recorded as one run in the flags table, making replays idempotent.
    """

    def flag_batch(batch_df: DataFrame, batch_id: int) -> None:
        changes = detect_incremental_changes(
            countries.only(stored_df, countries.get_distinct_codes(batch_df)), batch_df
        )
        flags.append(changes, unique_batch_name(batch_df, batch_id))

    return objects.writeStream.foreachBatch(flag_batch).option(
        "checkpointLocation", checkpoint_dir
    )
