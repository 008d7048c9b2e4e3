"""Export and restore queries, and their individual steps, run on the tables in a data directory.

The store is initialized from the `store_objects` snapshot, and `dump_objects` holds the incoming dumps.
All output is written under `out_dir`, which defaults to a new directory in shared scratch space.
"""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries, schemas
from placeloom.functions.geodesy import measure_geometry
from placeloom.functions.sql import case_lookup, one_of
from placeloom.operators.relational import first_per_key, skew_join, summarize
from placeloom.plans.hierarchy import ids
from placeloom.plans.hierarchy.queries import start_build
from placeloom.plans.hierarchy.tables import (
    ALIAS_TABLE,
    REGISTRY_TABLE,
    AddressTables,
    summarize_objects,
)
from placeloom.plans.publishing import database, dumps, extraction, merge, preview
from placeloom.plans.publishing.checks import Checks
from placeloom.plans.publishing.restore import restore
from placeloom.plans.publishing.standalone import StandaloneDump
from placeloom.plans.publishing.store import Store
from placeloom.plans.validation import names
from placeloom.plans.validation.flags import FlagTable
from placeloom.session import run_concurrently
from placeloom.sources.tables import read_optional_table, read_table
from placeloom.storage.scratch import new_output_path, create_temporary_folder

log = logging.getLogger(__name__)

_IDENTITY_KEY = ("country_code", "object_type", "osm_id")


def _load_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> tuple[DataFrame, DataFrame, Store]:
    store = Store(spark, f"{out_dir or new_output_path(spark, 'publishing')}/store")
    return (
        read_table(spark, data_dir, "store_objects"),
        read_table(spark, data_dir, "dump_objects"),
        store,
    )


def extract_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract a dump for each country from the raw elements and return the dumped objects."""
    root = f"{out_dir or new_output_path(spark, 'publishing')}/dumps"
    codes = countries.get_distinct_codes(read_table(spark, data_dir, "map_nodes"))
    extraction.extract(
        spark,
        data_dir,
        root,
        codes,
        wiki=read_optional_table(spark, data_dir, "wiki_articles"),
    )
    return summarize_objects(dumps.read_objects(spark, root, codes))


def export_country_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the built objects as one dump per country and return the dumps' row counts."""
    root = f"{out_dir or new_output_path(spark, 'publishing')}/dumps"
    objects = read_table(spark, data_dir, "dump_objects")
    dumps.export(AddressTables.of(objects), root, countries.get_distinct_codes(objects))
    return dumps.summarize_dumps(spark, root)


def prepare_restore(
    spark: SparkSession, data_dir: str, out_dir: str
) -> tuple[Store, str, list[str]]:
    """Write the store and the dumps. Returns the store, the dumps' folder and their country codes."""
    stored, incoming, store = _load_inputs(spark, data_dir, out_dir)
    root = f"{out_dir}/dumps"
    codes = countries.get_distinct_codes(incoming)
    run_concurrently(
        spark,
        [
            lambda: store.load(stored),
            lambda: dumps.export(AddressTables.of(incoming), root, codes),
        ],
    )
    return store, root, codes


def restore_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore all dumps in ascending country code order and return the resulting stored objects."""
    store, root, codes = prepare_restore(
        spark, data_dir, out_dir or new_output_path(spark, "publishing")
    )
    restore(spark, root, store.root, codes)
    return store.objects().selectExpr(
        *_IDENTITY_KEY,
        "internal_id",
        "compact_id",
        "street_id",
        "name",
        "state_osm_id",
        "city_osm_id",
    )


def publish_validated_dumps(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    validate: bool = True,
) -> DataFrame:
    """Validate, compare and restore all dumps, and return each named object that is stored or flagged."""
    out_dir = out_dir or new_output_path(spark, "publishing")
    store, root, codes = prepare_restore(spark, data_dir, out_dir)
    flags = FlagTable(spark, f"{out_dir}/flags")
    previous_run_ids = flags.run_ids()
    wiki, gazetteer = (
        read_table(spark, data_dir, name) for name in ("wiki_articles", "gazetteer")
    )
    checks = Checks(validate=validate, flags=flags, wiki=wiki, gazetteer=gazetteer)
    restore(spark, root, store.root, codes, checks=checks)
    flagged = summarize(
        flags.read().where(f"NOT {one_of('run_id', previous_run_ids)}"),
        _IDENTITY_KEY,
        name_flag=f"max(IF(source = '{names.RELOAD_SOURCE}', flag_type, NULL))",
        wiki=f"count_if(source = '{names.WIKI_SOURCE}')",
        gazetteer=f"count_if(source = '{names.GAZETTEER_SOURCE}')",
    )
    return (
        store.objects(schemas.NAMED_TYPES)
        .join(flagged, list(_IDENTITY_KEY), "full")
        .selectExpr(
            *_IDENTITY_KEY,
            "internal_id IS NOT NULL AS stored",
            "internal_id",
            *names.VALIDATION_COLUMNS,
            "name_flag",
            "coalesce(wiki, 0) AS n_wiki_flags",
            "coalesce(gazetteer, 0) AS n_gazetteer_flags",
        )
    )


def export_database_dump(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    codes: countries.CountryCodes | None = None,
) -> DataFrame:
    """Build the hierarchy, export it as a SQL dump, and summarize each object read back from the dump."""
    staging_store = Store(spark, create_temporary_folder(spark, "address-tables").path)
    staging_store.write(start_build(spark, data_dir, codes).tables(), codes)
    decoded = database.export(
        staging_store.tables(),
        f"{out_dir or new_output_path(spark, 'publishing')}/database",
    )
    decoded = decoded.only(countries.get_distinct_codes(staging_store.registry()))
    database.verify(decoded, staging_store.tables())
    vertices = "geometry.points || flatten(geometry.lines) || flatten(flatten(geometry.polygons))"
    measured = decoded.objects.withColumn("true_size", measure_geometry("geometry"))
    return summarize_objects(
        measured,
        "greatest(size(tags), 0) AS n_tags",
        "postcodes",
        f"array_min(({vertices}).x) AS min_lon",
        f"array_min(({vertices}).y) AS min_lat",
        "IF(object_type = 'street', true_size.length_m, 0) AS length_m",
        "true_size.area_m2",
    ).drop("compact_id", "importance", "lon", "lat")


def export_store_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Restore all dumps, export the store as a standalone SQL dump, and return every row read back from it."""
    out_dir = out_dir or new_output_path(spark, "publishing")
    store, root, codes = prepare_restore(spark, data_dir, out_dir)
    restore(spark, root, store.root, codes)
    dump = StandaloneDump.write(store.tables(), f"{out_dir}/database")
    coordinates = (
        "get(geometry.points, 0).x AS lon",
        "get(geometry.points, 0).y AS lat",
    )
    decoded = (
        df.selectExpr("internal_id", f"{is_rejected} AS rejected", *select_exprs)
        for is_rejected, tables in ((False, dump.accepted), (True, dump.rejected))
        for df, *select_exprs in (
            (
                tables.objects,
                "object_type AS table_name",
                "osm_id",
                "country_code",
                "id",
                "name",
                *coordinates,
            ),
            (tables.registry, f"'{REGISTRY_TABLE}' AS table_name"),
            (tables.aliases, f"'{ALIAS_TABLE}' AS table_name", "osm_id"),
        )
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), decoded
    ).selectExpr(
        "table_name",
        "internal_id",
        "osm_id",
        "country_code",
        f"{case_lookup('table_name', dump.keys)} AS key_column",
        "rejected",
        "id AS compact_id",
        "name",
        "lon",
        "lat",
    )


def run_countries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract and publish the supported countries sequentially, and report the ids assigned to each."""
    out_dir = out_dir or new_output_path(spark, "publishing")
    store = Store(spark, f"{out_dir}/store").load(
        read_table(spark, data_dir, "store_objects")
    )
    root = f"{out_dir}/dumps"
    codes = countries.get_distinct_codes(read_table(spark, data_dir, "map_nodes"))
    wiki = read_optional_table(spark, data_dir, "wiki_articles")
    offsets = extraction.extract_and_publish(
        spark, data_dir, root, store.root, codes, wiki
    )
    group_keys = ["country_code", "object_type"]
    extracted = summarize(
        dumps.read_objects(spark, root, offsets),
        group_keys,
        n_extracted="count(*)",
        first_id="min(internal_id)",
        last_id="max(internal_id)",
    )
    stored = summarize(
        countries.only(store.objects(), offsets), group_keys, n="count(*)"
    )
    return extracted.join(stored, group_keys, "left").selectExpr(
        *group_keys,
        f"CAST({case_lookup('country_code', offsets)} AS BIGINT) AS id_offset",
        "n_extracted",
        "coalesce(n, 0) AS n_stored",
        "first_id",
        "last_id",
    )


def replace_country_partitions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the street and building partitions of the dumps' countries and return both tables."""
    stored, incoming, store = _load_inputs(spark, data_dir, out_dir)
    store.load(stored, merge.BULK_TYPES).replace_objects(
        incoming, merge.BULK_TYPES, countries.get_distinct_codes(incoming)
    )
    return store.objects(merge.BULK_TYPES).selectExpr(
        *_IDENTITY_KEY, "internal_id", "compact_id", "street_id", "name", "housenumber"
    )


def delete_country(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete the dumps' countries from the five small tables and return the remaining rows."""
    stored, incoming, store = _load_inputs(spark, data_dir, out_dir)
    types = (*merge.SHARED_TYPES, "postcode")
    store.load(stored, types).delete_countries(
        countries.get_distinct_codes(incoming), types
    )
    parent_ids = "struct(state_osm_id, city_osm_id)"
    before = stored.where(one_of("object_type", types)).selectExpr(
        "internal_id", f"{parent_ids} AS links_before"
    )
    return (
        store.objects(types)
        .join(before, "internal_id")
        .selectExpr(
            *_IDENTITY_KEY,
            "internal_id",
            "state_osm_id",
            "city_osm_id",
            f"{parent_ids} != links_before AS detached",
        )
    )


def insert_absent_objects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert the dumps' shared objects if not already stored, and report which country owns each afterwards."""
    stored, incoming, store = _load_inputs(spark, data_dir, out_dir)
    inserted = (
        store.load(stored, merge.SHARED_TYPES)
        .insert_absent(incoming)
        .selectExpr("internal_id", "true AS accepted")
    )
    owners = first_per_key(
        store.objects(merge.SHARED_TYPES), merge.SHARED_KEY, ["internal_id"]
    ).selectExpr(
        *merge.SHARED_KEY,
        "country_code AS holder_country_code",
        "internal_id AS holder_internal_id",
        "name AS holder_name",
    )
    return skew_join(
        incoming.join(inserted, "internal_id", "left"),
        owners,
        merge.SHARED_KEY,
        "inner",
    ).selectExpr(
        *_IDENTITY_KEY,
        "accepted IS NOT NULL AS inserted",
        "holder_country_code",
        "holder_internal_id",
        "holder_name",
    )


def merge_registry(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Add the dumps' ids to the registry and return the merged registry."""
    stored, incoming, store = _load_inputs(spark, data_dir, out_dir)
    store.load(stored, [REGISTRY_TABLE]).register(ids.build_registry(incoming))
    log.info("the next id offset is %d", store.next_offset())
    return (
        store.registry()
        .join(stored.selectExpr("internal_id", "true AS known"), "internal_id", "left")
        .selectExpr("internal_id", "object_type", "known IS NULL AS added")
    )


def upsert_aliases(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Map each source id to its most recently loaded internal id and return each alias with its change type."""
    stored, incoming, store = _load_inputs(spark, data_dir, out_dir)
    store.load(stored, [ALIAS_TABLE]).upsert_aliases(ids.build_aliases(incoming))
    before = summarize(stored, ["osm_id"], previous_internal_id="max(internal_id)")
    change_type = """CASE WHEN previous_internal_id IS NULL THEN 'inserted'
        WHEN previous_internal_id != internal_id THEN 'updated' ELSE 'unchanged' END"""
    return (
        store.aliases()
        .join(before, "osm_id", "left")
        .selectExpr(
            "osm_id", "internal_id", "previous_internal_id", f"{change_type} AS change"
        )
    )


def store_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and maximum ids of the store's seven object tables."""
    return merge.row_counts(read_table(spark, data_dir, "store_objects"))


def id_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each id that a restore would retire to its replacement, so consumers can update saved ids."""
    return preview.id_redirects(
        read_table(spark, data_dir, "store_objects"),
        read_table(spark, data_dir, "dump_objects"),
    )


def reload_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much each dump would change, and flag those that remove too much data to be published."""
    return preview.reload_impact(
        read_table(spark, data_dir, "store_objects"),
        read_table(spark, data_dir, "dump_objects"),
    )
