"""The live store: nine Parquet tables at `<root>/table_name=<table>`, each partitioned by country.

Each table can be read independently. Hive-style directory names also let one Spark job
read or overwrite several of the seven object tables in a single pass.

Each source id has one alias, partitioned by the country that last loaded it and then by id range bucket.
A reload therefore rewrites another country's bucket only when it takes over a border object from it.
Row counts are cached per partition, so a reload does not have to recount other countries either.
"""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from placeloom import countries, schemas
from placeloom.functions.sql import one_of
from placeloom.operators.relational import first_per_key, summarize
from placeloom.plans.hierarchy import ids
from placeloom.plans.hierarchy.tables import (
    ALIAS_TABLE,
    REGISTRY_TABLE,
    TABLE_NAMES,
    AddressTables,
    route_objects,
)
from placeloom.plans.publishing import merge
from placeloom.session import run_concurrently
from placeloom.storage import partitioned
from placeloom.storage.files import Files
from placeloom.storage.lease import Lease
from placeloom.storage.scratch import materialize

BUCKETED_ALIASES_SCHEMA = schemas.columns(schemas.ALIASES, bucket=schemas.INT)


class Store:
    """Read and write operations on the store's tables. `restore` combines them into crash-safe reloads."""

    def __init__(self, spark: SparkSession, root: str):
        """Open the store, creating any missing table directories."""
        self.spark, self.root = spark, root
        self.files = Files(spark, root)
        for table in TABLE_NAMES:
            self.files.make_folder(self.path(table))

    def path(self, table: str) -> str:
        return f"{self.root}/table_name={table}"

    def lease(self) -> Lease:
        """Return the store's exclusive write lease."""
        return Lease(self.spark, f"{self.root}/_lease")

    def objects(self, types: Sequence[str] = schemas.OBJECT_TYPES) -> DataFrame:
        return self._read(types, schemas.OBJECTS)

    def registry(self) -> DataFrame:
        return self._read([REGISTRY_TABLE], schemas.REGISTRY)

    def aliases(self) -> DataFrame:
        """Return each source id with its most recently loaded internal id."""
        return self.filed_aliases().drop("bucket")

    def filed_aliases(self) -> DataFrame:
        return self._read([ALIAS_TABLE], BUCKETED_ALIASES_SCHEMA)

    def tables(self) -> AddressTables:
        return AddressTables(self.objects(), self.registry(), self.aliases())

    def next_offset(self) -> int:
        return ids.max_internal_id(self.registry())

    def highest_compact_id(self, but_for: str) -> int:
        other_country_objects = self.objects(merge.BULK_TYPES).where(
            f"NOT {one_of('country_code', [but_for])}"
        )
        return other_country_objects.selectExpr("coalesce(max(compact_id), 0)").first()[
            0
        ]

    def known_ids(
        self, codes: countries.CountryCodes | None = None, follow_members: bool = False
    ) -> ids.KnownIds:
        """Return the ids to reuse: each object's stored id, falling back to its latest unused id in the registry.

        This also keeps ids stable for objects that were rejected as cross-border duplicates or that reappear. With
        `follow_members`, streets and buildings inherit the id of the stored object that contained their members.
        """
        objects, registry = (
            countries.only(df, codes) for df in (self.objects(), self.registry())
        )
        stored, registered = (
            df.selectExpr(
                *ids.IDENTITY_KEY, f"struct({priority} AS rank, internal_id) AS claim"
            )
            for priority, df in (
                (2, objects),
                (
                    1,
                    registry.join(
                        objects, ["internal_id", "country_code"], "left_anti"
                    ),
                ),
            )
        )
        reusable_ids = summarize(
            stored.union(registered),
            ids.IDENTITY_KEY,
            internal_id="max(claim).internal_id",
        )
        members = countries.only(self.objects(merge.BULK_TYPES), codes).selectExpr(
            *ids.IDENTITY_KEY,
            "internal_id",
            "coalesce(osm_ids, array(osm_id)) AS osm_ids",
        )
        return ids.KnownIds(
            reusable_ids, self.next_offset(), members if follow_members else None
        )

    def row_counts(self) -> dict[str, int]:
        """Return each object table's row count. Recounts and caches only changed partitions, so requires the lease."""
        cache = {
            (table, code): self.files.read_text(self._count_path(table, code))
            for table in schemas.OBJECT_TYPES
            for column, _, code in (
                name.partition("=") for name in self.files.names(self.path(table))
            )
            if column == "country_code"
        }
        if stale_partitions := [
            partition for partition, cached_count in cache.items() if not cached_count
        ]:
            is_stale = one_of(
                "concat(table_name, country_code)", map("".join, stale_partitions)
            )
            grouped = self._read(
                schemas.OBJECT_TYPES, schemas.OBJECTS, is_stale
            ).groupBy("object_type", "country_code")
            counts = {(table, code): n for table, code, n in grouped.count().collect()}
            for partition in stale_partitions:
                cache[partition] = str(counts.get(partition, 0))
                self.files.write_text(self._count_path(*partition), cache[partition])
        return {
            table: sum(int(cache[key]) for key in cache if key[0] == table)
            for table in schemas.OBJECT_TYPES
        }

    def write(
        self,
        tables: AddressTables,
        codes: countries.CountryCodes | None = None,
        only: Sequence[str] = TABLE_NAMES,
    ) -> None:
        """Overwrite the `codes` partitions of the tables in `only`. Defaults to all input countries and all tables."""
        codes = (
            countries.get_distinct_codes(tables.registry)
            if codes is None
            else countries.normalize(codes)
        )
        routed = (
            (df, [name for name in names if name in only])
            for df, names in tables.routed()
        )
        run_concurrently(
            self.spark,
            (partial(self._replace, df, names, codes) for df, names in routed if names),
        )

    def next_edition(self, root: str, tables: AddressTables) -> "Store":
        """Write a newer build to a separate store. Its registry extends this store's, which is left unchanged."""
        registry = self.registry().unionByName(
            tables.registry.join(self.registry(), "internal_id", "left_anti")
        )
        new_store = Store(self.spark, root)
        codes = countries.get_distinct_codes(
            self.registry().unionByName(tables.registry)
        )
        new_store.write(
            replace(
                tables, registry=registry, aliases=_deduplicate_aliases(tables.aliases)
            ),
            codes,
        )
        return new_store

    def load(self, objects: DataFrame, only: Sequence[str] = TABLE_NAMES) -> "Store":
        """Initialize a new store from a snapshot of live objects. Each source id maps to its highest internal id."""
        latest_aliases = first_per_key(
            objects.selectExpr(*schemas.ALIASES.names), ["osm_id"], ["internal_id DESC"]
        )
        self.write(
            replace(AddressTables.of(objects), aliases=latest_aliases), only=only
        )
        return self

    def replace_objects(
        self, objects: DataFrame, types: Sequence[str], codes: Sequence[str]
    ) -> None:
        """Overwrite the partitions for the given object types and countries, leaving all others unchanged."""
        self._replace(route_objects(objects), types, codes)

    def replace_aliases(
        self, bucketed: DataFrame, partitions: Sequence[tuple[str, int]]
    ) -> None:
        partitioned.replace_partitions(
            bucketed, self.path(ALIAS_TABLE), merge.ALIAS_PARTITION_COLUMNS, partitions
        )

    def append_objects(self, objects: DataFrame, codes: Sequence[str]) -> None:
        """Append the objects of the given countries."""
        self._forget_counts(schemas.OBJECT_TYPES, codes)
        routed = route_objects(countries.only(objects, codes))
        routed.write.parquet(self.root, "append", ["table_name", "country_code"])

    def features_without(self, codes: Sequence[str]) -> merge.PartitionRewrite:
        """Return the rewrite that clears references to these countries from other countries' natural features."""
        other_features = self.objects(["natural_feature"]).where(
            f"NOT {one_of('country_code', codes)}"
        )
        return merge.detach_features(
            other_features, countries.only(self.objects(["city", "state"]), codes)
        )

    def delete_countries(
        self, codes: countries.CountryCodes, types: Sequence[str] = schemas.OBJECT_TYPES
    ) -> None:
        """Delete the given countries without leaving dangling references in other countries' natural features."""
        codes = countries.normalize(codes)
        features = self.features_without(codes)
        self.replace_objects(
            materialize(features.rows), ["natural_feature"], features.codes
        )
        self.replace_objects(features.rows.limit(0), types, codes)

    def insert_absent(self, incoming: DataFrame) -> DataFrame:
        """Insert the shared objects not yet stored under any country, and return them."""
        shared = incoming.where(one_of("object_type", merge.SHARED_TYPES))
        new_objects = materialize(
            merge.find_new_objects(self.objects(merge.SHARED_TYPES), shared)
        )
        self.append_objects(new_objects, countries.get_distinct_codes(new_objects))
        return new_objects

    def register(self, incoming: DataFrame) -> None:
        """Insert ids missing from the registry. The registry is append-only, so this is idempotent."""
        new_entries = incoming.join(
            merge.filter_by_id_ranges(self.registry(), incoming),
            "internal_id",
            "left_anti",
        )
        new_entries.write.parquet(self.path(REGISTRY_TABLE), "append", "country_code")

    def upsert_aliases(self, incoming: DataFrame) -> None:
        """Upsert aliases by `osm_id`. Among incoming duplicates, keep the one whose country code sorts last."""
        bucketed, partitions = merge.upsert_aliases(
            self.filed_aliases(), materialize(_deduplicate_aliases(incoming))
        )
        self.replace_aliases(materialize(bucketed), partitions)

    def _count_path(self, table: str, code: str) -> str:
        return f"{self.root}/_counts/{table}-{code}"

    def _forget_counts(self, tables: Sequence[str], codes: Sequence[str]) -> None:
        for partition in product(tables, codes):
            if self.files.exists(path := self._count_path(*partition)):
                self.files.write_text(path)

    def _read(
        self, tables: Sequence[str], schema: StructType, condition: str = "true"
    ) -> DataFrame:
        reader = self.spark.read.schema(
            schemas.columns(schema, table_name=schemas.TEXT)
        ).option("basePath", self.root)
        return (
            reader.parquet(*map(self.path, tables))
            .where(condition)
            .selectExpr(*schema.names)
        )

    def _replace(
        self, routed: DataFrame, tables: Sequence[str], codes: Sequence[str]
    ) -> None:
        if ALIAS_TABLE in tables:
            self._replace_country_aliases(
                countries.only(routed.drop("table_name"), codes), codes
            )
        else:
            self._forget_counts(tables, codes)
            partitioned.replace(
                routed, self.root, table_name=tables, country_code=codes
            )

    def _replace_country_aliases(
        self, aliases: DataFrame, codes: Sequence[str]
    ) -> None:
        bucketed = aliases.selectExpr("*", merge.ALIAS_BUCKET)
        folder = self.path(ALIAS_TABLE)
        if any(self.files.exists(f"{folder}/country_code={code}") for code in codes):
            partitions = (
                countries.only(self.filed_aliases(), codes)
                .unionByName(bucketed)
                .select(merge.ALIAS_PARTITION_COLUMNS)
            )
            self.replace_aliases(bucketed, partitions.distinct().collect())
        else:
            partitioned.repartition_for_write(
                bucketed, merge.ALIAS_PARTITION_COLUMNS
            ).write.parquet(folder, "append", merge.ALIAS_PARTITION_COLUMNS)


def _deduplicate_aliases(aliases: DataFrame) -> DataFrame:
    return first_per_key(aliases, ["osm_id"], ["country_code DESC"])
