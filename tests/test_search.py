"""Tests for search tables and statistics that have no reference SQL query."""

import pyarrow.parquet as pq

from placeloom.plans.search import addresses, queries
from placeloom.sources.tables import read_table
from tests.brute.objects import Objects
from tests.brute.rows import group_rows, table, where
from tests.compare import assert_same_rows, collect_rows


def test_house_numbers_are_in_natural_order(spark, traps_dir):
    street = queries.street_house_lists(spark, traps_dir).where("name = 'ÉÉ'").first()
    assert (street.n_buildings, street.housenumbers) == (
        10,
        ["0", "2", "010", "10", "10a", "1" + "0" * 30, "", "a"],
    )


def test_cell_counts_match_reference_and_files_are_sorted_by_geohash(
    spark, data_dir, tmp_path
):
    assert_same_rows(
        queries.geohash_cells(spark, data_dir, str(tmp_path)),
        Objects(data_dir).geohash_cells,
    )
    for partition_dir in (tmp_path / "objects_by_geohash").glob("country_code=*"):
        sort_keys = [
            (row["geohash"], row["osm_id"])
            for file in sorted(partition_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys and sort_keys == sorted(sort_keys)


def test_approx_cardinalities_are_within_tolerance(spark, data_dir):
    address_rows = table(data_dir, "imp_buildings") + [
        row | {"housenumber": row["kind"]}
        for row in where(table(data_dir, "imp_points"), layer="housenumber")
    ]
    rows_by_country = group_rows(address_rows, "country_code") | {"ALL": address_rows}
    estimates = collect_rows(queries.approx_address_cardinalities(spark, data_dir))
    assert sorted(row["country_code"] for row in estimates) == sorted(rows_by_country)
    for estimate in estimates:
        rows = rows_by_country[estimate["country_code"]]
        distinct_values = {
            "n_street_names": {
                row["addr_street"] for row in rows if row["addr_street"]
            },
            "n_postcodes": {
                row["addr_postcode"] for row in rows if row["addr_postcode"]
            },
            "n_addresses": {
                (row["addr_street"], row["housenumber"], row["addr_postcode"])
                for row in rows
                if row["addr_street"] and row["housenumber"]
            },
        }
        assert all(
            abs(estimate[name] - len(values)) <= 0.03 * len(values)
            for name, values in distinct_values.items()
        )


def test_approx_cardinalities_are_zero_for_empty_input(spark, empty_dir):
    assert queries.approx_address_cardinalities(spark, empty_dir).collect() == [
        ("ALL", 0, 0, 0)
    ]


def test_geocoding_falls_back_from_building_to_street_to_city(spark, traps_dir):
    expected = {
        ("GB", "BORDERTOWN", "éé", "2"): ("building", 2, 26),
        ("GB", "Bordertown", "ÉÉ", "10A"): ("building", 1, 25),
        ("GB", "Bordertown", "ÉÉ", ""): ("street", 1, 11),
        ("GB", "Bordertown", "", "2"): ("none", 0, None),
        ("CH", "bordertown", None, None): ("city", 1, 3),
        ("CH", "Bordertown ", "Old Street", "1"): ("none", 0, None),
    }
    requests_df = spark.createDataFrame(
        list(expected), ["country_code", "city_name", "street_name", "housenumber"]
    )
    geocoded_df = addresses.geocode(
        requests_df, read_table(spark, traps_dir, "store_objects")
    )
    assert {row[:4]: row[4:7] for row in geocoded_df.collect()} == expected


def test_approx_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    groups = group_rows(
        [
            row
            for row in table(data_dir, "store_objects")
            if row["importance"] is not None
        ],
        "country_code",
        "object_type",
    )
    quantiles = collect_rows(queries.approx_importance_quantiles(spark, data_dir))
    assert len(quantiles) == 5 * len(groups)
    for row in quantiles:
        values, probability = [
            member["importance"]
            for member in groups[row["country_code"], row["object_type"]]
        ], row["percent"] / 100
        assert row["n_objects"] == len(values) and row["importance"] in values
        assert (
            sum(value < row["importance"] for value in values)
            <= (probability + 0.01) * len(values) + 1
        )
        assert (
            sum(value <= row["importance"] for value in values)
            >= (probability - 0.01) * len(values) - 1
        )
