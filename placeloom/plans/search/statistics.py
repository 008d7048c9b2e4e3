"""Statistics for sizing an extraction and checking rankings for ties."""

from pyspark.sql import DataFrame

from placeloom.operators.relational import summarize

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14
PERCENTILES = (10, 25, 50, 75, 99)
QUANTILE_ACCURACY = 2000
# A street name is frequent if it appears in at least one in this many addresses.
MIN_FREQUENCY_DENOMINATOR = 100


def estimate_address_cardinalities(addresses: DataFrame) -> DataFrame:
    """Estimate distinct counts of street names, postcodes and addresses, per country and overall (`ALL`)."""
    address_hash = "xxhash64(addr_street, housenumber, postcode IS NULL, postcode)"
    value_exprs = {
        "n_street_names": "nullif(addr_street, '')",
        "n_postcodes": "nullif(postcode, '')",
        "n_addresses": f"IF(addr_street != '' AND housenumber != '', {address_hash}, NULL)",
    }
    sketches = summarize(
        addresses,
        ["country_code"],
        **{
            name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
            for name, expr in value_exprs.items()
        },
    )
    per_country = sketches.selectExpr(
        "country_code",
        *(f"hll_sketch_estimate({name}) AS {name}" for name in value_exprs),
    )
    total_exprs = (
        f"coalesce(hll_sketch_estimate(hll_union_agg({name})), 0) AS {name}"
        for name in value_exprs
    )
    return per_country.unionByName(
        sketches.selectExpr("'ALL' AS country_code", *total_exprs)
    )


def estimate_importance_quantiles(objects: DataFrame) -> DataFrame:
    """Estimate importance percentiles per country and type. Each is an observed value, not an interpolation."""
    fractions = ", ".join(f"{percent / 100}D" for percent in PERCENTILES)
    summaries = summarize(
        objects.where("importance IS NOT NULL"),
        ["country_code", "object_type"],
        n_objects="count(*)",
        found=f"percentile_approx(importance, array({fractions}), {QUANTILE_ACCURACY})",
    )
    return summaries.selectExpr(
        "*", f"posexplode(array{PERCENTILES}) AS (nth, percent)"
    ).selectExpr(
        "country_code",
        "object_type",
        "percent",
        "n_objects",
        "found[nth] AS importance",
    )


def find_frequent_street_names(footprints: DataFrame) -> DataFrame:
    """Return the street names that appear on at least one percent of a country's addressed footprints.

    Partial aggregation reduces the data to one row per name and task before the shuffle, so exact
    counts cost about as much as a sketch.
    """
    counts = summarize(
        footprints.where("addr_street != ''"),
        ["country_code", "addr_street"],
        n_estimate="count(*)",
    )
    # Small enough to broadcast: one row per country code.
    totals = summarize(counts, ["country_code"], n_total="sum(n_estimate)").hint(
        "broadcast"
    )
    return counts.join(totals, "country_code").where(
        f"n_estimate * {MIN_FREQUENCY_DENOMINATOR} >= n_total"
    )


def count_importance_ties(objects: DataFrame) -> DataFrame:
    """Return each city's most common street importance and the share of its streets tied at that value."""
    city_key = ["country_code", "city_osm_id"]
    value_counts = summarize(
        objects.where("object_type = 'street' AND importance IS NOT NULL"),
        [*city_key, "importance"],
        n="count(*)",
    )
    return summarize(
        value_counts,
        city_key,
        n_streets="sum(n)",
        n_values="count(*)",
        modal_importance="max(struct(n, importance)).importance",
        modal_share="max(n) / sum(n)",
    )
