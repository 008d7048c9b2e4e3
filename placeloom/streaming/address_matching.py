"""Match streaming address points to the nearest road with the same street name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from placeloom import schemas
from placeloom.functions import planar
from placeloom.operators.proximity import NearestLine
from placeloom.plans.hierarchy.buildings import DISTANCE_TOLERANCE, STREET_SEARCH_RADIUS
from placeloom.plans.hierarchy.regions import OBJECT_KEY
from placeloom.storage import partitioned
from placeloom.storage.files import Files
from placeloom.storage.scratch import materialize
from placeloom.streaming.arrivals import unique_batch_name

ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
OUTCOMES = ("matched", "unmatched")
ADDRESS_MATCH_SCHEMA = schemas.columns(
    country_code=schemas.TEXT,
    osm_id=schemas.LONG,
    housenumber=schemas.TEXT,
    road_osm_id=schemas.LONG,
    distance=schemas.DOUBLE,
    outcome=schemas.TEXT,
)


def index_roads(lines: DataFrame) -> NearestLine:
    """Build a spatial index of named highways for reuse across batches."""
    named_highways = lines.where("layer = 'highway' AND name != ''")
    roads = named_highways.selectExpr(
        "country_code", "name AS addr_street", "osm_id AS road_osm_id", "way"
    )
    return NearestLine.of(
        roads, ["addr_street", "country_code"], "road_osm_id", STREET_SEARCH_RADIUS
    )


def match_addresses(addresses: DataFrame, road_index: NearestLine) -> DataFrame:
    """Join each distinct address to the nearest road with its street name, with nulls if none is in the search radius."""
    geometries = addresses.selectExpr(
        *OBJECT_KEY, "addr_street", f"{planar.point_to_polygons('point')} AS way"
    )
    nearest = road_index.to(geometries, DISTANCE_TOLERANCE)
    return addresses.join(
        nearest.select(*OBJECT_KEY, "road_osm_id", "distance"), OBJECT_KEY, "left"
    ).selectExpr(
        "country_code",
        "osm_id",
        "housenumber",
        "road_osm_id",
        "distance",
        "IF(road_osm_id IS NULL, 'unmatched', 'matched') AS outcome",
    )


def match_address_stream(
    points: DataFrame, road_index: NearestLine, out_dir: str, checkpoint_dir: str
) -> DataStreamWriter:
    """Match incoming address points and write them to `<out_dir>/outcome=matched` or `outcome=unmatched`.

    Duplicates can arrive at any time. Deduplication keeps seen ids in the state store, so it costs
    one lookup per point regardless of how many came before. This state is unbounded, so it is kept
    off-heap in RocksDB unless the session already configures a state store provider.
    """
    spark = points.sparkSession
    Files(spark, out_dir).make_folder(out_dir)
    for key, value in ROCKSDB_STATE_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = unique_batch_name(batch_df, batch_id)
        matches = match_addresses(materialize(batch_df), road_index).selectExpr(
            "*", f"'{batch_name}' AS batch"
        )
        partitioned.replace(matches, out_dir, outcome=OUTCOMES, batch=[batch_name])

    addresses = points.where("layer = 'housenumber'").selectExpr(
        *OBJECT_KEY, "kind AS housenumber", "addr_street", "way AS point"
    )
    deduplicated_df = addresses.dropDuplicates(OBJECT_KEY)
    return deduplicated_df.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )


def read_address_matches(spark: SparkSession, out_dir: str) -> DataFrame:
    return partitioned.read(spark, out_dir, ADDRESS_MATCH_SCHEMA)
