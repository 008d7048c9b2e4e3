"""Assign ids in geohash order, so that nearby objects get similar ids and id sets compress well.

A `compact_id` is sequential within a country, with separate sequences for streets and buildings.
An `internal_id` comes from one sequence shared by all types and is recorded in the registry.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from placeloom.functions.geohash import geohash_bits, geohash_to_base32
from placeloom.functions.sql import case_lookup, one_of
from placeloom.operators.matching import greedy_matching
from placeloom.operators.numbering import with_row_number
from placeloom.operators.relational import (
    Names,
    conform_to_schema,
    skew_join,
    summarize,
)
from placeloom.schemas import ALIASES, REGISTRY
from placeloom.storage.scratch import materialize, stage_table

# The order in which object types are assigned internal ids.
NUMBERING_ORDER = (
    "street",
    "building",
    "city",
    "state",
    "country",
    "natural_feature",
    "postcode",
)
HAS_COMPACT_ID = one_of("object_type", ("street", "building"))
IDENTITY_KEY = ["osm_id", "country_code", "object_type"]

_TYPE_RANK = case_lookup(
    "object_type", {name: rank for rank, name in enumerate(NUMBERING_ORDER)}
)
_TABLE_KEY = ["country_code", "object_type"]


class KnownIds(NamedTuple):
    """The `internal_id` of each identity key in earlier editions, and the highest id ever assigned.

    If `members` (the last edition's streets and buildings with their `osm_ids`) is set, these two
    types are matched by member overlap instead, so their ids stay stable when their first member changes.
    """

    objects: DataFrame
    highest: int
    members: DataFrame | None = None


def max_internal_id(df: DataFrame) -> int:
    """Return the maximum `internal_id`, or 0 if there is none, as the id offset for the next extraction."""
    return df.selectExpr("coalesce(max(internal_id), 0)").first()[0]


def _number_along_curve(
    objects: DataFrame, tie_breakers: Names, **coarser_partitions: Names
) -> DataFrame:
    keyed = objects.selectExpr(
        "*", f"{geohash_bits()} AS curve", f"{_TYPE_RANK} AS type_rank"
    )
    return with_row_number(
        keyed,
        ["country_code", "type_rank"],
        ["curve", "osm_id", *tie_breakers],
        **coarser_partitions,
    )


def draw(
    objects: DataFrame, offset: int, known_ids: KnownIds | None = None
) -> tuple[DataFrame, DataFrame]:
    """Allocate ids to new objects from `offset` in each country. Returns all allocated ids and each object's final ids.

    The two differ for a postal area, which is allocated one id per containing state and keeps the
    lowest. A building's final ids include `street_id`, the compact id of its street. With `known_ids`,
    only compact ids start at `offset`, and internal ids come from `assign_stable_ids`.
    """
    allocated_ids = _number_along_curve(
        objects, ["state_osm_id"], in_country=["country_code"]
    ).selectExpr(
        *IDENTITY_KEY,
        "street_osm_id",
        "lon",
        "lat",
        f"{max(offset, 1)} + in_country AS internal_id",
        f"IF({HAS_COMPACT_ID}, {offset} + position, NULL) AS compact_id",
    )
    street_ids = allocated_ids.where("object_type = 'street'").selectExpr(
        "country_code", "osm_id AS street_osm_id", "compact_id AS street_id"
    )
    final_ids = materialize(
        summarize(
            skew_join(allocated_ids, street_ids, ["street_osm_id", "country_code"]),
            IDENTITY_KEY,
            internal_id="min(internal_id)",
            compact_id="min(compact_id)",
            street_id="min(street_id)",
            lon="min(lon)",
            lat="min(lat)",
        )
    )
    require_unique_compact_ids(final_ids)
    if known_ids:
        stable_ids = assign_stable_ids(final_ids, known_ids).drop(
            "internal_id", "reused"
        )
        allocated_ids = final_ids = stage_table(
            stable_ids.withColumnRenamed("stable_id", "internal_id"), "stable-ids"
        )
    return allocated_ids, final_ids.drop("lon", "lat")


def attach_ids(objects: DataFrame, final_ids: DataFrame) -> DataFrame:
    """Populate the objects' id columns from the final ids returned by `draw`."""
    return (
        objects.drop("internal_id", "compact_id", "street_id")
        .join(final_ids, IDENTITY_KEY)
        .selectExpr(*objects.columns)
    )


def renumber_internally(objects: DataFrame, offset: int) -> DataFrame:
    """Add a `new_internal_id` from a single sequence across all countries."""
    return _number_along_curve(objects, ["internal_id"], overall=[]).selectExpr(
        *objects.columns, f"{max(offset, 1)} + overall AS new_internal_id"
    )


def renumber_compactly(objects: DataFrame, offset: int) -> DataFrame:
    """Compute a `new_id` for streets and buildings, and a `new_street_id` for buildings.

    Each country is offset by the object count of all preceding countries, as if they were loaded sequentially.
    """
    # One row per country code, so small enough to broadcast.
    country_offsets = summarize(objects, ["country_code"], n="count(*)").selectExpr(
        "country_code", f"{offset} + sum(n) OVER (ORDER BY country_code) - n AS start"
    )
    streets_and_buildings = objects.where(HAS_COMPACT_ID).select(
        *_TABLE_KEY, "osm_id", "internal_id", "compact_id", "street_id", "lon", "lat"
    )
    numbered = (
        _number_along_curve(streets_and_buildings, ["internal_id"])
        .join(country_offsets.hint("broadcast"), "country_code")
        .selectExpr(
            *_TABLE_KEY,
            "osm_id",
            f"{geohash_to_base32('curve')} AS geohash",
            "start + position AS new_id",
            "compact_id",
            "IF(object_type = 'building', street_id, NULL) AS street_id",
        )
    )
    streets = numbered.where("object_type = 'street'").selectExpr(
        "country_code", "compact_id AS street_id", "new_id"
    )
    street_key = ["street_id", "country_code"]
    new_street_ids = summarize(streets, street_key, new_street_id="min(new_id)")
    return skew_join(numbered, new_street_ids, street_key).drop(
        "street_id", "compact_id"
    )


def assign_stable_ids(objects: DataFrame, known_ids: KnownIds) -> DataFrame:
    """Add a `stable_id`: the existing id if there is one (flagged `reused`), otherwise a previously unused id."""
    stable_ids = summarize(
        known_ids.objects, IDENTITY_KEY, stable_id="min(internal_id)"
    )
    joined = materialize(objects.join(stable_ids, IDENTITY_KEY, "left"))
    new_objects = renumber_internally(
        joined.where("stable_id IS NULL"), known_ids.highest
    )
    existing_objects = joined.where("stable_id IS NOT NULL").selectExpr(
        *objects.columns, "stable_id", "true AS reused"
    )
    return existing_objects.unionByName(
        new_objects.selectExpr(
            *objects.columns, "new_internal_id AS stable_id", "false AS reused"
        )
    )


def follow_members(known_ids: KnownIds, later: DataFrame) -> KnownIds:
    """Transfer the ids of `known_ids.members` to the `later` streets and buildings sharing the most `osm_ids`.

    Pairs are matched greedily and one-to-one by descending shared member count, with ties broken by
    the earlier and then the later `osm_id`. The larger part of a split street therefore keeps its id,
    and a merged street inherits the id of its larger part.
    """
    earlier_members = known_ids.members.selectExpr(
        *_TABLE_KEY,
        "internal_id",
        "osm_id AS earlier_osm_id",
        "explode(osm_ids) AS member",
    )
    later_members = later.selectExpr(*IDENTITY_KEY, "explode(osm_ids) AS member")
    shared_members = earlier_members.join(later_members, ["member", *_TABLE_KEY])
    pairs = summarize(
        shared_members,
        [*IDENTITY_KEY, "earlier_osm_id", "internal_id"],
        n_shared="count(*)",
    )
    matches = greedy_matching(
        pairs,
        _TABLE_KEY,
        "earlier_osm_id",
        "osm_id",
        ["-n_shared", "earlier_osm_id", "osm_id"],
    )
    other_type_ids = known_ids.objects.where(f"NOT {HAS_COMPACT_ID}").select(
        *IDENTITY_KEY, "internal_id"
    )
    return KnownIds(
        other_type_ids.union(matches.select(other_type_ids.columns)), known_ids.highest
    )


def build_lineage(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Diff two editions' streets and buildings by internal id, returning `change`, both OSM ids and `n_shared` members."""
    before, after = (
        df.where(HAS_COMPACT_ID).selectExpr(
            "internal_id", *_TABLE_KEY, f"osm_id AS {side}_osm_id", f"osm_ids AS {side}"
        )
        for side, df in (("earlier", earlier), ("later", later))
    )
    return before.join(after, ["internal_id", *_TABLE_KEY], "full").selectExpr(
        "internal_id",
        *_TABLE_KEY,
        "nvl2(earlier_osm_id, nvl2(later_osm_id, 'kept', 'gone'), 'new') AS change",
        "earlier_osm_id",
        "later_osm_id",
        "coalesce(array_size(array_intersect(earlier, later)), 0L) AS n_shared",
    )


def build_registry(objects: DataFrame) -> DataFrame:
    return conform_to_schema(
        objects.where("internal_id IS NOT NULL").select("internal_id", *IDENTITY_KEY),
        REGISTRY,
    )


def build_aliases(objects: DataFrame) -> DataFrame:
    """Map each `osm_id` to its lowest internal id, per country."""
    min_ids = summarize(
        objects.where("osm_id IS NOT NULL"),
        ["osm_id", "country_code"],
        internal_id="min(internal_id)",
    )
    return conform_to_schema(min_ids, ALIASES)


def require_unique_compact_ids(objects: DataFrame) -> None:
    counts = summarize(
        objects.where(HAS_COMPACT_ID), ["compact_id", *_TABLE_KEY], n="count(*)"
    )
    duplicate = counts.where("n > 1").first()
    if duplicate:
        raise ValueError(
            f"{duplicate.country_code} has {duplicate.n} {duplicate.object_type}s with compact id {duplicate.compact_id}"
        )
