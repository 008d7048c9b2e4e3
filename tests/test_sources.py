"""Tests for the file readers, using files built here at the byte level. The corruption is synthetic."""

import gzip
import lzma
import zipfile
import zlib

import pyarrow as pa
import pytest

from placeloom.sources import gazetteer
from placeloom.sources.extracts import UnreadableFileError, flatten_elements
from placeloom.sources.pbf_source import read_pbf
from placeloom.sources.wiki_dump import load_wiki_dump
from placeloom.sources.xml import read_xml


def varint(value):
    value &= (1 << 64) - 1
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + varint(value >> 7)
    )


def signed(value):
    return 2 * value if value >= 0 else -2 * value - 1


def message(*fields):
    """Encode (field number, value) pairs as a protobuf message. Values are ints, lists of ints (packed) or bytes."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += varint(field_number << 3) + varint(value)
        else:
            body = b"".join(map(varint, value)) if isinstance(value, list) else value
            encoded += varint(field_number << 3 | 2) + varint(len(body)) + body
    return encoded


def block(kind, payload, field=3, compress=zlib.compress):
    blob = message((2, len(payload)), (field, compress(payload)))
    header = message((1, kind), (3, len(blob)))
    return len(header).to_bytes(4, "big") + header + blob


def steps(*deltas):
    return list(map(signed, deltas))


STRINGS = (
    1,
    message(*((1, text.encode()) for text in ("", "name", "Hoch\nstraße 🏠", "outer"))),
)
DENSE = message(
    (1, steps(2**40, -1, 5)),
    (5, b""),
    (8, steps(475_000_001, -950_000_002, 0)),
    (9, steps(-1_800_000_000, 3_600_000_000, -1)),
    (10, [1, 2, 0, 0, 1, 0, 0]),
)
PLAIN_NODE = message(
    (1, signed(3)), (2, [1]), (3, [3]), (8, signed(-5)), (9, signed(7))
)
WAYS = message(
    (3, message((1, 8), (8, steps(3, 0, 300)))),
    (3, message((1, 9))),
    (3, message((1, 10), (2, [1]), (3, [2]), (8, steps(4)))),
)
RELATION = message((1, 11), (8, [3, 0]), (9, steps(8, 3)), (10, [1, 2]))
PBF_HEADER = block(b"OSMHeader", message((4, b"OsmSchema-V0.6"), (4, b"DenseNodes")))
PBF = (
    PBF_HEADER
    + block(
        b"OSMData",
        message(
            STRINGS,
            (2, message((1, PLAIN_NODE))),
            (17, 1000),
            (19, 10**9),
            (20, -(10**9)),
        ),
        field=1,
        compress=bytes,
    )
    + block(
        b"OSMData",
        message(
            STRINGS, (2, message((2, DENSE))), (2, WAYS), (2, message((4, RELATION)))
        ),
    )
)
XML = """<?xml version="1.0" encoding="UTF-8"?>
<osm version="0.6"><bounds minlat="0"/>
  <node id="3" lon="-0.999993" lat="0.999995"><tag k="name" v="outer"/></node>
  <node id="1099511627775" lon="180" lat="-47.5000001"/>
  <node id="1099511627776" lon="-180" lat="47.5000001"><tag k="name" v="Hoch&#10;straße 🏠"/></node>
  <node
     id="1099511627780" lon="179.9999999" lat="-47.5000001"><tag k='name' v=''/></node>
  <way id="8"><nd ref="3"/><nd ref="3"/><nd ref="303"/></way><way id="9"/>
  <way id="10"><nd ref="4"/><tag k="name" v="Hoch&#10;stra&#223;e 🏠"/></way>
  <relation id="11"><member type="way" ref="8" role="outer"/><member type="relation" ref="11" role=""/></relation>
</osm>
""".encode()
ELEMENTS = [
    ("AT", "node", 3, -0.999993, 0.999995, [], ["name=outer"]),
    ("AT", "node", 2**40 - 1, 180.0, -47.5000001, [], []),
    ("AT", "node", 2**40, -180.0, 47.5000001, [], ["name=Hoch\nstraße 🏠"]),
    ("AT", "node", 2**40 + 4, 179.9999999, -47.5000001, [], ["name="]),
    ("AT", "relation", 11, None, None, ["way:8:outer", "relation:11:"], []),
    ("AT", "way", 8, None, None, ["3", "3", "303"], []),
    ("AT", "way", 9, None, None, [], []),
    ("AT", "way", 10, None, None, ["4"], ["name=Hoch\nstraße 🏠"]),
]
SAMPLE_SQL_DUMP = b"""SET client_encoding = 'UTF8';
COPY public.wikipedia_redirect (only_column) FROM stdin;
COPY wikipedia_article FROM stdin;
\\.
COPY public.wikipedia_article ("language", title, langcount, importance, wd_page_title) FROM stdin;
de\ta\\\\n\\tb\\r\\n\t3\t1e-05\tQ1
en\t\\\\N\t\\N\t\\N\t
en\tCOPY x FROM stdin;\t1\t0.5\t\\N
\\.
ALTER TABLE public.wikipedia_article OWNER TO nobody;
"""


def write_file(directory, name, content):
    (directory / name).parent.mkdir(parents=True, exist_ok=True)
    (directory / name).write_bytes(content)
    return str(directory)


def test_reads_pbf_extract(spark, tmp_path):
    write_file(tmp_path / "with space", "BE/other.osm.pbf", b"never opened")
    write_file(tmp_path / "with space", "at/empty.osm.pbf", PBF_HEADER)
    assert (
        sorted(
            flatten_elements(
                read_pbf(
                    spark,
                    write_file(tmp_path / "with space", "at/map.osm.pbf", PBF),
                    "AT",
                )
            ).collect()
        )
        == ELEMENTS
    )


@pytest.mark.parametrize(("field", "codec"), [(4, "lzma"), (6, "lz4_raw"), (7, "zstd")])
def test_reads_pbf_blocks_with_other_compression_codecs(spark, tmp_path, field, codec):
    def compress(payload):
        return (
            lzma.compress(payload)
            if codec == "lzma"
            else pa.compress(payload, codec, asbytes=True)
        )

    content = PBF_HEADER + block(
        b"OSMData", message(STRINGS, (2, WAYS)), field, compress
    )
    assert (
        sorted(
            flatten_elements(
                read_pbf(spark, write_file(tmp_path, "AT/map.osm.pbf", content))
            ).collect()
        )
        == ELEMENTS[-3:]
    )


@pytest.mark.parametrize("bytes_per_task", [1 << 20, 61])
def test_reads_whole_or_split_xml_ignoring_comments_cdata_and_processing_instructions(
    spark, tmp_path, bytes_per_task
):
    fake_nodes = b'<node id="99" lon="1" lat="1"/> ' * 5
    ignored_xml = b"<!--> <![CDATA[ %b --><![CDATA[ <!-- ?> %b ]]><?note --> %b ?>" % (
        fake_nodes,
        fake_nodes,
        fake_nodes,
    )
    content = (
        XML.replace(b'<way id="10">', ignored_xml + b'<way id="10">')
        + b"<!-- %b -->" % fake_nodes
    )
    elements = read_xml(
        spark,
        write_file(tmp_path, "AT/map.osm", content),
        bytes_per_task=bytes_per_task,
    )
    assert sorted(flatten_elements(elements).collect()) == ELEMENTS


@pytest.mark.parametrize(
    "content",
    [
        b"",
        PBF[:-1],
        PBF + b"\0\0",
        PBF[:-9] + b"?" + PBF[-8:],
        PBF[len(PBF_HEADER) :],
        block(b"OSMHeader", message((4, b"HistoricalInformation"))),
    ],
    ids=[
        "empty",
        "cut in a block",
        "cut in a header",
        "flipped byte",
        "no header",
        "unknown feature",
    ],
)
def test_invalid_pbf_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(Exception, match=r"cannot read \S*damaged.osm.pbf"):
        read_pbf(spark, write_file(tmp_path, "AT/damaged.osm.pbf", content))


@pytest.mark.parametrize(
    "content",
    [
        b"",
        XML[:-8],
        XML.replace(b"</way>", b"", 1),
        XML.replace(b'ref="4"', b'ref="x"'),
    ],
    ids=["empty", "cut", "unclosed", "no number"],
)
def test_invalid_xml_error_includes_file_name(spark, tmp_path, content):
    with pytest.raises(Exception, match=r"cannot read \S*damaged.osm"):
        flatten_elements(
            read_xml(
                spark,
                write_file(tmp_path, "AT/damaged.osm", content),
                bytes_per_task=200,
            )
        ).collect()


def test_missing_country_extract_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="FR"):
        read_pbf(spark, write_file(tmp_path, "AT/map.osm.pbf", PBF), ["AT", "FR"])


def test_wiki_dump_loads_and_corrupt_archives_leave_table_unchanged(spark, tmp_path):
    archive = gzip.compress(SAMPLE_SQL_DUMP)
    output_path = str(tmp_path / "articles")
    expected = {
        ("Q1", "de", "a\\n\tb\r\n", 1e-5),
        ("", "en", "\\N", None),
        (None, "en", "COPY x FROM stdin;", 0.5),
    }
    assert (
        set(
            load_wiki_dump(
                spark, write_file(tmp_path / "good", "a.sql.gz", archive), output_path
            ).collect()
        )
        == expected
    )
    corrupt_archives = {
        "FAILED_READ_FILE": archive[:-12],
        "(?s)FAILED_READ_FILE.*CRC": archive[:-8] + b"????" + archive[-4:],
        "ends within a block": gzip.compress(SAMPLE_SQL_DUMP.rpartition(b"\\.")[0]),
        "wrong number of fields": gzip.compress(
            SAMPLE_SQL_DUMP.replace(b"\t3\t", b"\t")
        ),
    }
    for i, (error_pattern, content) in enumerate(corrupt_archives.items()):
        write_file(tmp_path / str(i), "a.sql.gz", archive)
        with pytest.raises(Exception, match=error_pattern):
            load_wiki_dump(
                spark, write_file(tmp_path / str(i), "b.sql.gz", content), output_path
            )
    with pytest.raises(UnreadableFileError):
        load_wiki_dump(
            spark, write_file(tmp_path / "empty", "a.sql.gz", b""), output_path
        )
    assert set(spark.read.parquet(output_path).collect()) == expected


def test_wiki_dump_supports_many_copy_blocks(spark, tmp_path):
    blocks = b"".join(
        b"COPY wikipedia_article FROM stdin;\nQ%d\tde\tOrt\t1\n\\.\n" % i
        for i in range(60_000)
    )
    articles_df = load_wiki_dump(
        spark,
        write_file(tmp_path, "a.sql.gz", gzip.compress(blocks)),
        str(tmp_path / "articles"),
    )
    assert articles_df.count() == articles_df.distinct().count() == 60_000


def test_gazetteer_preserves_text_verbatim(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "NO.zip", "w") as archive:
        archive.writestr("readme.txt", "not data")
        archive.writestr(
            "NO.txt",
            '1\t "Å" \\ \t60.5\t-1e-3\tP\t\tNO\t0\n2\t\t1\t2\tA\tADM1\tNO\t\n'
            "3\tHill\t1\t2\tp\tX\tNO\t5\n4\tVoid\t1\t2\t\t\tNO\t5",
        )
    places_df = gazetteer.load_gazetteer(spark, str(tmp_path), str(tmp_path / "places"))
    assert sorted(places_df.collect()) == [
        (1, ' "Å" \\ ', 60.5, -0.001, "P", None, "NO", 0),
        (2, "", 1.0, 2.0, "A", "ADM1", "NO", None),
    ]
    assert (tmp_path / "places" / "country_code=NO").is_dir()
    with pytest.raises(Exception, match="wrong number of fields"):
        gazetteer.load_gazetteer(
            spark, str(tmp_path), str(tmp_path / "places"), gazetteer.GEONAMES_LAYOUT
        )


def test_reads_gazetteer_in_geonames_layout(spark, tmp_path):
    fields = "7|Ortsburg|Ortsburg|Oburg,Ort|47.5|9.25|P|PPL|AT||08|801|80101||1200||412|Europe/Vienna|2024-01-01"
    with zipfile.ZipFile(tmp_path / "AT.zip", "w") as archive:
        archive.writestr("AT.txt", fields.replace("|", "\t") + "\n")
    places_df = gazetteer.read_gazetteer(
        spark, str(tmp_path), gazetteer.GEONAMES_LAYOUT
    )
    assert places_df.collect() == [(7, "Ortsburg", 47.5, 9.25, "P", "PPL", "AT", 1200)]
