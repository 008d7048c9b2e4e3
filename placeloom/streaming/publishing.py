"""Publish streets, buildings and postcodes while a reload is in progress."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from placeloom import countries
from placeloom.functions.sql import one_of
from placeloom.plans.publishing.merge import filter_by_id_ranges
from placeloom.plans.publishing.store import Store
from placeloom.storage.files import Files

STREAMED_TYPES = ("street", "building", "postcode")

# A composite key is needed because postcodes have one row per state and derived postcodes have no id.
_ROW_KEY_EXPR = "struct(internal_id, country_code, object_type, state_osm_id, postcode) AS _identity"


def _append_new(store: Store, objects: DataFrame, codes: list[str]) -> None:
    incoming_df = countries.only(objects, codes).where(
        one_of("object_type", STREAMED_TYPES)
    )
    existing_keys = filter_by_id_ranges(
        store.objects(STREAMED_TYPES), incoming_df
    ).selectExpr(_ROW_KEY_EXPR)
    store.append_objects(
        incoming_df.selectExpr("*", _ROW_KEY_EXPR).join(
            existing_keys, "_identity", "left_anti"
        ),
        codes,
    )


def publish_stream(
    objects: DataFrame, store: Store, checkpoint_dir: str
) -> DataStreamWriter:
    """Add incoming objects to the store. A country's first row, of any type, triggers an overwrite of its old rows.

    Each checkpoint corresponds to one reload; a new checkpoint overwrites the countries again. The
    caller must hold the store's lease for as long as the stream runs.
    """
    files = Files(store.spark, checkpoint_dir)
    marker_dir = f"{checkpoint_dir}/retired"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        replaced_codes = files.names(marker_dir)
        new_codes = [
            code
            for code in countries.get_distinct_codes(batch_df)
            if code not in replaced_codes
        ]
        store.replace_objects(batch_df, STREAMED_TYPES, new_codes)
        for code in new_codes:
            files.write_text(f"{marker_dir}/{code}")
        if replaced_codes:
            _append_new(store, batch_df, replaced_codes)

    return objects.writeStream.foreachBatch(publish_batch).option(
        "checkpointLocation", checkpoint_dir
    )
