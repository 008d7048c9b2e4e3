"""Preview the changes a reload would make to the store, without restoring anything."""

from pyspark.sql import DataFrame

from placeloom import countries
from placeloom.functions.sql import literal
from placeloom.operators.neighbours import haversine_distance
from placeloom.operators.relational import first_per_key, summarize
from placeloom.plans.hierarchy.ids import IDENTITY_KEY

# An object counts as moved if its position changes by more than this many metres.
MOVE_THRESHOLD_M = 1000.0
# A dump that loses more than this fraction of a table's rows was probably built from a broken boundary.
MAX_LOSS_RATIO = 0.1


def _join_old_and_new(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Join the reloaded countries' stored (`old`) and incoming (`new`) OSM objects. Either side may be null."""

    def select_versions(objects_df: DataFrame, alias: str) -> DataFrame:
        osm_objects_df = objects_df.where("osm_id IS NOT NULL").selectExpr(
            *IDENTITY_KEY, f"struct(internal_id, name, lon, lat) AS {alias}"
        )
        return first_per_key(osm_objects_df, IDENTITY_KEY, [f"{alias}.internal_id"])

    affected_df = countries.only(stored_df, countries.get_distinct_codes(incoming_df))
    return select_versions(affected_df, "old").join(
        select_versions(incoming_df, "new"), IDENTITY_KEY, "full"
    )


def id_redirects(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Map each id retired by the reload to its replacement, or to null if the object is deleted."""
    retired_df = _join_old_and_new(stored_df, incoming_df).where(
        "old IS NOT NULL AND NOT old.internal_id <=> new.internal_id"
    )
    return retired_df.selectExpr(
        "old.internal_id AS retired_id",
        "new.internal_id AS successor_id",
        "country_code",
        "object_type",
        "osm_id",
    )


def reload_impact(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Count added, deleted, renamed and moved objects per country and type. `hold_back` flags excessive row loss."""
    return summarize(
        _join_old_and_new(stored_df, incoming_df),
        ["country_code", "object_type"],
        n_stored="count(old)",
        n_added="count_if(old IS NULL)",
        n_gone="count_if(new IS NULL)",
        n_renamed="count_if(old.name != new.name)",
        n_moved=f"count_if({haversine_distance('old.lon', 'old.lat', 'new.lon', 'new.lat')} > {literal(MOVE_THRESHOLD_M)})",
        hold_back=f"count_if(new IS NULL) > {literal(MAX_LOSS_RATIO)} * count(old)",
    )
