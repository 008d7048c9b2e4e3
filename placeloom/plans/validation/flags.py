"""The flags table, to which every check appends its findings."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from placeloom import schemas
from placeloom.functions.sql import literal
from placeloom.storage import partitioned
from placeloom.storage.files import Files, ManagedFolder

FINDING_COLUMNS = (
    "internal_id",
    "country_code",
    "source",
    "flag_type",
    "old_value",
    "new_value",
)
# Optional columns that describe the flagged object.
DETAIL_COLUMNS = ("object_type", "osm_id", "updated_at")


class FlagTable:
    """Flags at `<path>/country_code=<country>/run_id=<run>`. Nothing is ever changed or removed."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self.path = spark, path
        Files(spark, path).make_folder(path)

    def read(self, run_id: str | None = None) -> DataFrame:
        flags = partitioned.read(self._spark, self.path, schemas.FLAGS)
        return flags if run_id is None else flags.where(f"run_id = {literal(run_id)}")

    def run_ids(self) -> list[str]:
        fs = Files(self._spark, self.path)
        country_dirs = (
            f"{self.path}/{name}"
            for name in fs.names(self.path)
            if name.startswith("country_code=")
        )
        return sorted(
            {
                run_dir.removeprefix("run_id=")
                for country_dir in country_dirs
                for run_dir in fs.names(country_dir)
            }
        )

    def append(self, findings: DataFrame, run_id: str | None = None) -> str:
        """Add an id and a timestamp to each finding, append them as one run, and return the run id.

        Each country partition is committed atomically by a single rename. Retrying with the same
        `run_id` adds only the countries that the earlier attempt did not commit.
        """
        run_id = run_id or uuid.uuid4().hex
        flags = findings.selectExpr(
            f"concat_ws('-', {literal(run_id)}, country_code, monotonically_increasing_id()) AS id",
            *FINDING_COLUMNS,
            *(column for column in DETAIL_COLUMNS if column in findings.columns),
            "current_timestamp() AS detected_at",
        )
        staging = ManagedFolder(self._spark, self.path, "_incoming")
        try:
            flags.write.parquet(staging.path, "append", "country_code")
            for partition in staging.names(staging.path):
                target = f"{self.path}/{partition}/run_id={run_id}"
                if partition.startswith("country_code=") and not staging.exists(target):
                    staging.publish(f"{staging.path}/{partition}", target)
        finally:
            staging.discard()
        return run_id
