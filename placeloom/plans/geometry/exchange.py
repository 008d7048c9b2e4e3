"""Export imported geometry as well-known binary (WKB) and verify that the round trip is lossless."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from placeloom.functions import wkb
from placeloom.operators.relational import union_all
from placeloom.sources.tables import Layers, deduplicate_layer
from placeloom.storage import partitioned

CODECS = {
    "areas": (wkb.polygons_to_wkb, wkb.polygons_from_wkb),
    "buildings": (wkb.polygons_to_wkb, wkb.polygons_from_wkb),
    "lines": (wkb.line_to_wkb, wkb.line_from_wkb),
    "points": (wkb.point_to_wkb, wkb.point_from_wkb),
}
SHAPE_KEY = ["country_code", "layer", "osm_id"]


def select_shapes(layers: Layers, source: str) -> DataFrame:
    """Select an import table's key and `way` geometry, including duplicates. Footprints get the layer `building`."""
    layer_expr = "'building' AS layer" if source == "buildings" else "layer"
    return getattr(layers, source).selectExpr(
        "country_code", layer_expr, "osm_id", "way"
    )


def export_wkb(layers: Layers, path: str) -> DataFrame:
    """Write all geometry as the binary column `wkb`, partitioned by `source`, and return the table read back."""
    encoded = deduplicate_layer(
        union_all(
            select_shapes(layers, source).select(
                *SHAPE_KEY, lit(source).alias("source"), encode("way").alias("wkb")
            )
            for source, (encode, _) in CODECS.items()
        )
    )
    encoded.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", "source"
    )
    return partitioned.read(encoded.sparkSession, path, encoded.schema)


def verify_wkb(exported: DataFrame, layers: Layers) -> None:
    """Raise ValueError unless the exported table decodes to exactly the geometry of the layers."""
    mismatches = union_all(
        exported.where(f"source = '{source}'")
        .select(*SHAPE_KEY, decode("wkb").alias("decoded"))
        .join(select_shapes(layers, source), SHAPE_KEY[::-1], "full")
        .where("NOT decoded <=> way")
        .select(*SHAPE_KEY)
        for source, (_, decode) in CODECS.items()
    )
    n_mismatches, example = mismatches.selectExpr("count(*)", "min(struct(*))").first()
    if n_mismatches:
        raise ValueError(
            f"{n_mismatches} exported geometries differ from their source, such as {example}"
        )
