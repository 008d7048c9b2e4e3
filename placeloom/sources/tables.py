"""Read and write the Parquet tables of a data folder, each stored at `<folder>/<name>.parquet`."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries, schemas
from placeloom.functions.text import tag
from placeloom.session import run_concurrently
from placeloom.storage import partitioned
from placeloom.storage.files import Files

SCHEMAS = {
    "map_nodes": schemas.NODES,
    "map_ways": schemas.WAYS,
    "map_relations": schemas.RELATIONS,
    "imp_areas": schemas.AREAS,
    "imp_lines": schemas.LINES,
    "imp_points": schemas.POINTS,
    "imp_buildings": schemas.BUILDINGS,
    "imp_street_members": schemas.STREET_MEMBERS,
    "store_objects": schemas.OBJECT_CORE,
    "dump_objects": schemas.OBJECT_CORE,
    "wiki_articles": schemas.WIKI_ARTICLES,
    "gazetteer": schemas.GAZETTEER,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return partitioned.read(spark, table_path(folder, name), SCHEMAS[name])


def read_optional_table(
    spark: SparkSession, folder: str, name: str
) -> DataFrame | None:
    return (
        read_table(spark, folder, name)
        if Files(spark, folder).exists(table_path(folder, name))
        else None
    )


def _write_tables(
    tables: dict[str, DataFrame],
    prefix: str,
    folder: str,
    codes: countries.CountryCodes | None,
) -> None:
    spark = next(iter(tables.values())).sparkSession
    write_tasks = (
        partial(partitioned.write, df, table_path(folder, prefix + name), codes)
        for name, df in tables.items()
    )
    run_concurrently(spark, write_tasks)


@dataclass(frozen=True)
class Elements:
    """Raw map elements. ID references are scoped to one `country_code`, and tables may contain duplicates."""

    nodes: DataFrame
    ways: DataFrame
    relations: DataFrame

    @staticmethod
    def read(spark: SparkSession, folder: str) -> "Elements":
        return Elements(
            *(
                read_table(spark, folder, f"map_{name}")
                for name in Elements.__dataclass_fields__
            )
        )

    def write(
        self, folder: str, codes: countries.CountryCodes | None = None
    ) -> "Elements":
        """Overwrite the tables in `folder`, or only the given country partitions, and read them back."""
        _write_tables(
            {f"{kind}s": df for kind, df in self.by_kind().items()},
            "map_",
            folder,
            codes,
        )
        return self.read(self.nodes.sparkSession, folder).only(codes)

    def only(self, codes: countries.CountryCodes | None) -> "Elements":
        return Elements(*(countries.only(df, codes) for df in self.by_kind().values()))

    def nodes_with(self, keys: Collection[str]) -> DataFrame:
        """Return the nodes that have any of the given tag keys."""
        return self.nodes.where(
            " OR ".join(["false", *(f"{tag(key)} IS NOT NULL" for key in sorted(keys))])
        )

    def positions(self) -> DataFrame:
        """Return all nodes without the `tags` column."""
        return self.nodes.drop("tags")

    def by_kind(self) -> dict[str, DataFrame]:
        """Return the three tables keyed by element kind. Each table's ID column is `<kind>_id`."""
        return {"node": self.nodes, "way": self.ways, "relation": self.relations}

    def distinct(self) -> "Elements":
        return Elements(
            *(
                df.dropDuplicates([f"{kind}_id", "country_code"])
                for kind, df in self.by_kind().items()
            )
        )


@dataclass(frozen=True)
class Layers:
    """The typed, projected input tables of the address build. They may contain duplicates."""

    areas: DataFrame
    lines: DataFrame
    points: DataFrame
    buildings: DataFrame
    street_members: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Layers":
        return cls(
            *(
                read_table(spark, folder, f"imp_{name}")
                for name in cls.__dataclass_fields__
            )
        )

    def write(
        self, folder: str, codes: countries.CountryCodes | None = None
    ) -> "Layers":
        """Overwrite the tables in `folder`, or only the given country partitions, and read them back."""
        _write_tables(vars(self), "imp_", folder, codes)
        return self.read(self.areas.sparkSession, folder).only(codes)

    def only(self, codes: countries.CountryCodes | None) -> "Layers":
        return Layers(*(countries.only(df, codes) for df in vars(self).values()))


def deduplicate_layer(layer_df: DataFrame) -> DataFrame:
    """Deduplicate imported areas, lines, points or buildings."""
    return layer_df.dropDuplicates(
        [
            name
            for name in ("osm_id", "country_code", "layer", "source")
            if name in layer_df.columns
        ]
    )
