"""Validation phase that runs on new extracts before they are restored."""

from pyspark.sql import DataFrame

from placeloom import countries, schemas
from placeloom.operators.relational import union_all
from placeloom.plans.validation import names
from placeloom.plans.validation.flags import FINDING_COLUMNS, FlagTable
from placeloom.session import run_concurrently
from placeloom.storage import partitioned


def validate(
    objects: DataFrame,
    wiki: DataFrame,
    gazetteer: DataFrame,
    out_dir: str,
    skip: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Write the four named object tables with validation statuses, and append wiki and gazetteer flags.

    No object is removed or renamed. With `skip`, all objects are marked `FINE` and nothing is flagged.
    Returns the written objects and this run's flags.
    """
    spark = objects.sparkSession
    codes = countries.get_distinct_codes(objects)
    if skip:
        validated = names.with_validation_status(
            objects.where(names.IS_NAMED_TYPE), str(names.FINE)
        )
        findings = spark.createDataFrame([], schemas.FLAGS)
    else:
        validated = names.apply_rules(objects)
        mismatch_dfs = names.find_external_mismatches(objects, wiki, gazetteer)
        findings = union_all(
            df.select(*FINDING_COLUMNS, "object_type", "osm_id") for df in mismatch_dfs
        )
    flag_table = FlagTable(spark, f"{out_dir}/flags")
    objects_path = f"{out_dir}/objects"
    with_table_name = validated.selectExpr("*", "object_type AS table_name")
    run_id, _ = run_concurrently(
        spark,
        [
            lambda: flag_table.append(findings),
            lambda: partitioned.replace(
                with_table_name,
                objects_path,
                table_name=schemas.NAMED_TYPES,
                country_code=codes,
            ),
        ],
    )
    written = partitioned.read(
        spark, objects_path, schemas.columns(validated.schema, table_name=schemas.TEXT)
    )
    return countries.only(written.drop("table_name"), codes), flag_table.read(run_id)
