"""Tests for PBF block pruning. Deliberately corrupt blocks show that skipped data is never decompressed or decoded."""

import pytest
from pyspark.sql.datasource import EqualTo

from placeloom.plans.importing.assembly import assemble_lines
from placeloom.sources import pbf_source
from placeloom.sources.extracts import ELEMENT_SCHEMA, UnreadableFileError
from tests.compare import get_executed_plan
from tests.test_sources import PBF_HEADER, block, message, write_file, steps

SORTED_HEADER = block(
    b"OSMHeader", message((4, b"OsmSchema-V0.6"), (5, b"Sort.Type_then_ID"))
)
MALFORMED = b"\x0f"


def make_data_block(group: bytes, key: str = "", value: str = "", **options) -> bytes:
    string_table = message(*((1, text.encode("latin-1")) for text in ("", key, value)))
    return block(b"OSMData", message((1, string_table), (2, group)), **options)


def node(node_id: int, *tag: str) -> bytes:
    tags = [(10, [1, 2, 0])] if tag else []
    return make_data_block(
        message((2, message((1, steps(node_id)), (8, steps(0)), (9, steps(0)), *tags))),
        *tag
    )


def way(way_id: int, *tag: str, **options) -> bytes:
    return make_data_block(
        message((3, message((1, way_id), (2, [1]), (3, [2])))), *tag, **options
    )


NODES = [node(n, "place", "town") if n % 10 == 0 else node(n) for n in range(40)]
WAYS = [
    way(n, *[("highway", "primary"), ("highway", "track"), ("building", "yes")][n % 3])
    for n in range(40, 52)
]
RELATIONS = [make_data_block(message((4, message((1, n))))) for n in range(52, 55)]


@pytest.fixture
def read(spark, tmp_path):
    def load(
        *blocks: bytes, where: str = "true", header: bytes = SORTED_HEADER, **options
    ):
        source_dir = write_file(
            tmp_path / "with space", "AT/map.osm.pbf", header + b"".join(blocks)
        )
        return pbf_source.read_where(
            spark, source_dir, where, tag_columns=["highway", "addr:city"], **options
        )

    return load


def ids(df) -> list[int]:
    return sorted(row.element_id for row in df.collect())


@pytest.mark.parametrize("n_bytes", [1, 29, 300])
def test_each_block_belongs_to_one_partition_and_sorted_files_are_pruned_by_kind(
    tmp_path, n_bytes
):
    # A block header may list its fields in a different order, in which case the preceding byte range reads the block.
    header_size = int.from_bytes(WAYS[0][:4])
    reordered = (
        WAYS[0][:4]
        + WAYS[0][13 : 4 + header_size]
        + WAYS[0][4:13]
        + WAYS[0][4 + header_size :]
    )
    source_dir = write_file(
        tmp_path,
        "AT/map.osm.pbf",
        b"".join([SORTED_HEADER, *NODES, reordered, *WAYS[1:], *RELATIONS]),
    )

    def scan(*filters) -> tuple[int, list[int]]:
        reader = pbf_source.PbfReader(
            {"path": source_dir, "bytes_per_task": n_bytes, "single_scan": "true"},
            ELEMENT_SCHEMA,
        )
        reader.pushFilters(list(filters))
        batches = (
            batch
            for partition in reader.partitions()
            for batch in reader.read(partition)
        )
        return len(reader.partitions()), [
            n for batch in batches for n in batch["element_id"].to_pylist()
        ]

    n_partitions, all_ids = scan()
    scans_by_kind = [
        scan(EqualTo(("kind",), kind)) for kind in ("node", "way", "relation")
    ]
    assert (
        all_ids
        == [n for _, element_ids in scans_by_kind for n in element_ids]
        == list(range(55))
    )
    assert sum(n for n, _ in scans_by_kind) <= n_partitions + 2 and scan(
        EqualTo(("country_code",), "BE")
    ) == (0, [])


@pytest.mark.parametrize("is_plain", [False, True], ids=["read_where", "load"])
def test_pushed_filters_do_not_leak_between_queries(spark, tmp_path, read, is_plain):
    elements = read(
        *NODES, *WAYS, *RELATIONS, where="country_code = 'AT'", bytes_per_task=900
    )
    if is_plain:
        elements = spark.read.load(
            str(tmp_path / "with space"), "osm_pbf", tag_columns='["highway"]'
        )
    assert ids(elements.where("kind = 'way' AND tag_highway = 'track'")) == [
        40,
        43,
        46,
        49,
    ]
    assert ids(elements.where("kind IN ('relation')")) == [52, 53, 54]
    assert ids(elements) == list(range(55))
    relations_and_tracks = elements.where("kind = 'relation'").union(
        elements.where("tag_highway = 'track'")
    )
    assert ids(relations_and_tracks) == [40, 43, 46, 49, 52, 53, 54]


def test_blocks_without_matching_kind_key_or_value_are_not_decoded(read):
    blocks = [
        NODES[0],
        *WAYS[:3],
        make_data_block(message((3, MALFORMED)), "building", "ruin"),
        RELATIONS[0],
    ]
    assert ids(read(*blocks, header=PBF_HEADER, where="kind = 'node'")) == [0]
    assert ids(read(*blocks, where="tag_highway IS NOT NULL")) == [40, 42]
    assert ids(
        read(
            *blocks,
            make_data_block(message((3, MALFORMED)), "highway", "ruin"),
            where="tag_highway = 'track'"
        )
    ) == [40]
    assert ids(read(*blocks, NODES[1], any_tag=["place", "highway"])) == [0, 40, 42]
    with pytest.raises(Exception, match="malformed field"):
        read(*blocks).collect()


def test_block_embedded_in_tag_raises_instead_of_returning_rows(read):
    nested = way(1, "note", NODES[1].decode("latin-1"), field=1, compress=bytes)
    with pytest.raises(Exception, match="cannot read"):
        read(
            nested,
            kinds=["node"],
            header=PBF_HEADER,
            bytes_per_task=len(PBF_HEADER) + 5,
        ).collect()


@pytest.mark.parametrize("n_bytes", [1, 29, 300])
def test_truncated_block_raises_for_any_partition_size(tmp_path, n_bytes):
    source_dir = write_file(
        tmp_path,
        "AT/map.osm.pbf",
        b"".join([SORTED_HEADER, *NODES[:5], *WAYS[:2], RELATIONS[0][:-1]]),
    )
    reader = pbf_source.PbfReader(
        {"path": source_dir, "bytes_per_task": n_bytes, "kinds": '["relation"]'},
        ELEMENT_SCHEMA,
    )
    with pytest.raises(UnreadableFileError, match="ends within a block"):
        [batch for partition in reader.partitions() for batch in reader.read(partition)]


def test_small_file_list_does_not_trigger_broadcast_of_decoded_elements(
    spark, tmp_path
):
    elements = pbf_source.read_pbf(
        spark,
        write_file(tmp_path, "AT/map.osm.pbf", SORTED_HEADER + b"".join(NODES + WAYS)),
    )
    assert "Broadcast" not in get_executed_plan(
        assemble_lines(elements.ways, elements.positions())
    )
    assert (elements.nodes.count(), elements.ways.count()) == (len(NODES), len(WAYS))
