"""Read gazetteer places from zipped TSV files, one archive per country."""

import io
import zipfile
from collections.abc import Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from placeloom import schemas
from placeloom.functions.sql import one_of
from placeloom.sources.extracts import parallelize_work_items, opened
from placeloom.storage import partitioned
from placeloom.storage.files import Files
from placeloom.storage.scratch import materialize, stage_table

# Feature classes for populated places and administrative areas.
INCLUDED_FEATURE_CLASSES = ("P", "A")
PLAIN_LAYOUT = tuple(schemas.GAZETTEER.names)
# Column order of the public GeoNames country files.
GEONAMES_LAYOUT = (
    "place_id",
    "name",
    "ascii_name",
    "alternate_names",
    "lat",
    "lon",
    "feature_class",
    "feature_code",
    "country_code",
    "other_countries",
    "admin1",
    "admin2",
    "admin3",
    "admin4",
    "population",
    "elevation",
    "terrain",
    "timezone",
    "modified",
)

_LINES_PER_BATCH = 10_000


def _unzip_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream each archive's lines; reading a member to its end verifies its checksum."""
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        with opened(uri) as file, zipfile.ZipFile(file) as archive:
            for member in (
                name for name in archive.namelist() if name.lower() != "readme.txt"
            ):
                with io.TextIOWrapper(archive.open(member), "utf-8") as reader:
                    for lines in batched(
                        (line.removesuffix("\n") for line in reader), _LINES_PER_BATCH
                    ):
                        yield pa.record_batch({"line": pa.array(lines, pa.string())})


def read_gazetteer(
    spark: SparkSession, folder: str, layout: Sequence[str] = PLAIN_LAYOUT
) -> DataFrame:
    """Read populated places and administrative areas from `<folder>/*.zip`, using the column order in `layout`.

    The files have no header and no quoting. Empty fields are read as null, except for the name.
    """
    files = Files(spark, folder)
    if not files.exists(folder):
        raise FileNotFoundError(folder)
    archives = [{"uri": uri} for uri in files.sizes(f"{folder}/*.zip")]
    unzipped = parallelize_work_items(spark, archives, uri=pa.string()).mapInArrow(
        _unzip_lines, "line STRING"
    )
    # Archives are not splittable, so stage the lines to parse them in parallel.
    lines = stage_table(unzipped, "gazetteer-lines").where("line != ''")
    validated_fields_sql = f"IF(size(fields) = {len(layout)}, fields, raise_error(concat('wrong number of fields: ', line)))"
    split_lines = lines.selectExpr("line", r"split(line, '\t') AS fields").selectExpr(
        f"explode(array({validated_fields_sql})) AS fields"
    )
    column_sql = {
        name: f"nullif(fields[{index}], '')" for index, name in enumerate(layout)
    }
    column_sql["name"] = f"fields[{layout.index('name')}]"
    places = split_lines.selectExpr(
        *(
            f"CAST({column_sql[column.name]} AS {column.dataType.simpleString()}) AS {column.name}"
            for column in schemas.GAZETTEER
        )
    )
    return places.where(one_of("feature_class", INCLUDED_FEATURE_CLASSES))


def load_gazetteer(
    spark: SparkSession,
    folder: str,
    target_path: str,
    layout: Sequence[str] = PLAIN_LAYOUT,
) -> DataFrame:
    """Overwrite the gazetteer table at `target_path`. If an archive is invalid, the table is left unchanged."""
    return partitioned.save(
        materialize(read_gazetteer(spark, folder, layout)), target_path
    )
