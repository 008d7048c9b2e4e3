"""Test the XML reader against ElementTree and check its data skipping. Valid and malformed inputs are synthetic."""

from xml.etree import ElementTree

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from placeloom.sources import xml
from placeloom.sources.extracts import flatten_elements
from placeloom.sources.markup import TagIndex, validate_and_clean_markup
from placeloom.sources.tables import Elements
from tests.compare import assert_same_rows, collect_rows
from tests.test_sources import write_file

NAMES = ("nd", "node", "nodes", "tag")
ATTRIBUTES = ("id", "uid", "i", "k", "x-k")
ATTRIBUTE_VALUE_FRAGMENTS = [
    *"a é🏠>/=\t\n\r;#",
    "\r\n",
    " id=",
    "&amp;",
    "&amp;lt;",
    "&lt;",
    "&quot;",
    "&apos;",
    "&#10;",
    "&#x1F3E0;",
]
IGNORED_XML_FRAGMENTS = [
    "",
    "\n",
    "it's > \"",
    "<!-- <nd id='1'/> -->",
    '<![CDATA[<nd id="1"> <!--]]>',
    "<?note <nd id='1'/> ?>",
]

whitespace_strategy = st.sampled_from(["", " ", "\r\n\t "])


@st.composite
def elements(draw):
    name = draw(st.sampled_from(NAMES))
    attributes_xml = ""
    for attribute in draw(st.lists(st.sampled_from(ATTRIBUTES), unique=True)):
        quote, other_quote = draw(st.permutations("\"'"))
        value = "".join(
            draw(
                st.lists(
                    st.sampled_from([*ATTRIBUTE_VALUE_FRAGMENTS, other_quote]),
                    max_size=5,
                )
            )
        )
        attributes_xml += f" {draw(whitespace_strategy)}{attribute}{draw(whitespace_strategy)}={draw(whitespace_strategy)}{quote}{value}{quote}"
    ending = draw(st.sampled_from(["/>", f"></{name}>", f">'</{name} >"]))
    return f"<{name}{attributes_xml}{draw(whitespace_strategy)}{ending}{draw(st.sampled_from(IGNORED_XML_FRAGMENTS))}"


def node(node_id, tag_key=None):
    tag = f'<tag k="{tag_key}" v="{node_id}"/>' if tag_key else ""
    return f'<node uid="7" id="{node_id}" lon="{node_id / 10}" lat="1">{tag}</node>'


NODES = [
    node(node_id, [None, "place", "note", "pl&#97;ce", "place:old"][node_id % 5])
    for node_id in range(20)
]
WAYS = [
    f'<way id="{way_id}"><nd ref="1"/><nd ref="{way_id}"/><tag k="place" v=""/></way>'
    for way_id in range(12)
]
RELATIONS = [
    f'<relation id="{relation_id}"><member type="way" ref="1"/></relation>'
    for relation_id in range(3)
]


def extract(*fragments):
    return f"<osm>{''.join(fragments)}</osm>".encode()


@settings(max_examples=300, deadline=None)
@given(st.lists(elements(), max_size=6))
def test_attributes_match_element_tree(fragments):
    tag_index = TagIndex(validate_and_clean_markup(extract(*fragments)))
    root = ElementTree.fromstring(extract(*fragments))
    for name in NAMES:
        start_tags = tag_index.named(name)
        assert np.sum(~tag_index.close_themselves(start_tags)) == len(
            tag_index.named(f"/{name}")
        )
        for attribute in ATTRIBUTES:
            assert tag_index.values(start_tags, attribute).to_pylist() == [
                element.get(attribute) for element in root.iter(name)
            ]


@pytest.mark.parametrize(
    "document",
    [
        b'<!DOCTYPE osm [<!ENTITY one "1">]><osm><way id="&one;"/></osm>',
        '<osm><way id="1"/></osm>'.encode("utf-16"),
        extract('<way id="1"><way id="2"/></way>'),
        extract('<way id="1"><way id="2"></way></way>'),
        extract(f'<way id="1">{NODES[0]}</way>'),
        extract('<way uid="1"/>'),
    ],
    ids=[
        "document type",
        "UTF-16",
        "empty way in way",
        "way in way",
        "node in way",
        "no id",
    ],
)
def test_rejects_unsupported_or_invalid_documents(document):
    with pytest.raises(ValueError):
        xml.decode_element_columns(TagIndex(validate_and_clean_markup(document)), "way")


def test_chunks_contain_complete_elements(monkeypatch):
    monkeypatch.setattr(xml, "_CHUNK_BYTES", 100)
    chunks = list(xml._iter_element_chunks(extract(*NODES, *WAYS)))
    refs = [
        refs
        for chunk in chunks
        for refs in xml.decode_element_columns(TagIndex(chunk), "way")[
            "refs"
        ].to_pylist()
    ]
    assert len(chunks) > 10 and refs == [[1, way_id] for way_id in range(12)]


@pytest.mark.parametrize(
    "order",
    [list, lambda fragments: fragments[::2] + fragments[1::2]],
    ids=["by kind", "mixed"],
)
def test_filter_pushdown_matches_filtering_after_read(spark, tmp_path, order):
    input_dir = write_file(
        tmp_path, "AT/map.osm", extract(*order(NODES + WAYS + RELATIONS))
    )
    split_source = xml.read_xml(spark, input_dir, bytes_per_task=400)
    reference = Elements(*xml.read_xml(spark, input_dir).by_kind().values())
    assert sorted(flatten_elements(split_source).collect()) == sorted(
        flatten_elements(reference).collect()
    )
    assert_same_rows(
        split_source.nodes_with({"place"}),
        collect_rows(reference.nodes_with({"place"})),
    )
    assert_same_rows(split_source.positions(), collect_rows(reference.positions()))
    assert [
        split_source.nodes_with(keys).count()
        for keys in ({"place"}, {"place", "note"}, set())
    ] == [8, 12, 0]


def test_skips_splits_without_requested_element_type(spark, tmp_path):
    content = extract(*NODES[:8], '<node id="1" id="1"/>', *NODES[8:], *WAYS)
    source = xml.read_xml(
        spark, write_file(tmp_path, "AT/map.osm", content), bytes_per_task=300
    )
    assert (source.ways.count(), source.relations.count()) == (12, 0)
    with pytest.raises(Exception, match=r"cannot read \S*map.osm"):
        source.positions().count()


def test_filtered_rows_and_pruned_columns_are_not_decoded():
    tag_index = TagIndex(
        extract(NODES[1], '<node id="2" lon="east" lat="1"><tag k="note"/></node>')
    )
    assert xml.decode_element_columns(tag_index, "node", any_tag=["place"])[
        "element_id"
    ].to_pylist() == [1]
    assert "tags" not in xml.decode_element_columns(
        TagIndex(extract('<way id="1"><tag/></way>')), "way", with_tags=False
    )
