"""Tests for the cost of keeping IDs stable across dataset versions."""

from pyspark.sql.functions import udf

from placeloom.plans.hierarchy import ids


def test_previously_assigned_ids_are_read_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    @udf("long")
    def make_id_and_count_read(osm_id: int) -> int:
        read_count.add(1)
        return 100 + osm_id

    streets_df = spark.range(6).selectExpr(
        "id AS osm_id",
        "'DE' AS country_code",
        "'street' AS object_type",
        "id AS internal_id",
        "0D AS lon",
        "0D AS lat",
    )
    known_ids = ids.KnownIds(
        streets_df.where("osm_id < 4").withColumn(
            "internal_id", make_id_and_count_read("osm_id")
        ),
        200,
    )
    result = sorted(
        ids.assign_stable_ids(streets_df, known_ids)
        .select("osm_id", "stable_id", "reused")
        .collect()
    )
    assert result == [
        (0, 100, True),
        (1, 101, True),
        (2, 102, True),
        (3, 103, True),
        (4, 201, False),
        (5, 202, False),
    ]
    assert read_count.value == 4
