"""Compute the changes to apply to the store when countries are reloaded. This module performs no writes."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from placeloom import countries
from placeloom.functions.sql import literal, one_of
from placeloom.operators.relational import first_per_key, skew_join, summarize
from placeloom.schemas import OBJECT_TYPES
from placeloom.storage.partitioned import build_partition_predicate

# Objects of these types are stored once, even if they appear in several countries' extracts.
SHARED_TYPES = ("country", "state", "city", "natural_feature")
# These types account for nearly all rows and are stored separately for each country.
BULK_TYPES = ("street", "building")

SHARED_KEY = ["osm_id", "object_type"]

# Aliases are partitioned by country and source id range. Relations (most shared objects) get their own bucket.
ALIAS_PARTITION_COLUMNS = ["country_code", "bucket"]
ALIAS_BUCKET = "INT(pmod(shiftright(osm_id, 28), 64)) AS bucket"


@dataclass(frozen=True)
class PartitionRewrite:
    """The full replacement contents of a table's partitions for the countries in `codes`."""

    rows: DataFrame
    codes: list[str]


def filter_by_id_ranges(
    stored_df: DataFrame, incoming_df: DataFrame, id_column: str = "internal_id"
) -> DataFrame:
    """Return the stored rows whose id is null or falls within an incoming country's id range.

    Each country's ids form a single range, so Parquet predicate pushdown skips nearly all of a large table.
    """
    id_ranges = summarize(
        incoming_df, ["country_code"], low=f"min({id_column})", high=f"max({id_column})"
    ).collect()
    range_predicates = (
        f"{id_column} BETWEEN {literal(row.low)} AND {literal(row.high)}"
        for row in id_ranges
    )
    return stored_df.where(" OR ".join([f"{id_column} IS NULL", *range_predicates]))


def detach_features(features_df: DataFrame, parents_df: DataFrame) -> PartitionRewrite:
    """Null out natural features' references to `parents_df`, the cities and states about to be deleted."""
    marked_df = features_df
    for parent_type in ("city", "state"):
        deleted_parents_df = parents_df.where(
            f"object_type = '{parent_type}'"
        ).selectExpr(f"osm_id AS {parent_type}_osm_id", f"true AS {parent_type}_goes")
        marked_df = skew_join(
            marked_df, deleted_parents_df.distinct(), [f"{parent_type}_osm_id"]
        )
    affected_codes = countries.get_distinct_codes(
        marked_df.where("city_goes OR state_goes")
    )
    detached_df = countries.only(marked_df, affected_codes).selectExpr(
        "* EXCEPT (city_osm_id, state_osm_id)",
        "IF(city_goes, NULL, city_osm_id) AS city_osm_id",
        "IF(state_goes, NULL, state_osm_id) AS state_osm_id",
    )
    return PartitionRewrite(
        detached_df.selectExpr(*features_df.columns), affected_codes
    )


def find_new_objects(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return incoming objects not yet stored for any country, deduplicated by keeping the lowest country code."""
    return first_per_key(incoming_df, SHARED_KEY, ["country_code", "internal_id"]).join(
        stored_df, SHARED_KEY, "left_anti"
    )


def upsert_aliases(
    stored_df: DataFrame, incoming_df: DataFrame
) -> tuple[DataFrame, list[tuple[str, int]]]:
    """Return the new rows and the keys of partitions changed by an upsert on `osm_id`. Incoming ids must be unique."""
    incoming_df = incoming_df.selectExpr("*", ALIAS_BUCKET)
    superseded_df = stored_df.join(incoming_df, "osm_id", "left_semi")
    changed_partitions = sorted(
        map(
            tuple,
            superseded_df.unionByName(incoming_df)
            .select(ALIAS_PARTITION_COLUMNS)
            .distinct()
            .collect(),
        )
    )
    unchanged_df = stored_df.where(
        build_partition_predicate(ALIAS_PARTITION_COLUMNS, changed_partitions)
    ).join(incoming_df, "osm_id", "left_anti")
    return unchanged_df.unionByName(incoming_df), changed_partitions


def row_counts(objects_df: DataFrame) -> DataFrame:
    """Return `n_rows` and `max_internal_id` for each of the seven object types. Both are 0 for a type with no rows."""
    all_types_df = objects_df.sparkSession.range(0, 1, 1, 1).selectExpr(
        f"explode(array{OBJECT_TYPES}) AS object_type", "0L AS n"
    )
    object_ids_df = objects_df.where(one_of("object_type", OBJECT_TYPES)).selectExpr(
        "object_type", "1L AS n", "internal_id"
    )
    return summarize(
        object_ids_df.unionByName(all_types_df, allowMissingColumns=True),
        ["object_type"],
        n_rows="sum(n)",
        max_internal_id="coalesce(max(internal_id), 0)",
    )
