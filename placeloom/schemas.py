"""Schema definitions for every table that the library reads or stores."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TIME = TimestampType()


def columns(base: StructType | None = None, /, **column_types: DataType) -> StructType:
    """Build a schema from the fields of `base`, if any, followed by the given columns."""
    return StructType(
        [
            *(base or []),
            *(StructField(name, data_type) for name, data_type in column_types.items()),
        ]
    )


TAGS = MapType(TEXT, TEXT)
POINT = columns(x=DOUBLE, y=DOUBLE)
LINE = ArrayType(POINT)
POLYGONS = ArrayType(ArrayType(LINE))
# Final geometries include their SRID, which is WGS84 (degrees).
GEOMETRY = columns(points=LINE, lines=ArrayType(LINE), polygons=POLYGONS, srid=INT)
DEGREES_SRID = 4326
MEMBER = columns(kind=TEXT, ref_id=LONG, member_role=TEXT)

# Raw elements, with coordinates in degrees.
NODES = columns(node_id=LONG, country_code=TEXT, lon=DOUBLE, lat=DOUBLE, tags=TAGS)
WAYS = columns(way_id=LONG, country_code=TEXT, refs=ArrayType(LONG), tags=TAGS)
RELATIONS = columns(
    relation_id=LONG, country_code=TEXT, members=ArrayType(MEMBER), tags=TAGS
)

# Imported layers, with `way` in Web Mercator coordinates.
AREAS = columns(
    osm_id=LONG,
    country_code=TEXT,
    layer=TEXT,
    name=TEXT,
    kind=TEXT,
    place=TEXT,
    postal_code=TEXT,
    admin_level=INT,
    tags=TAGS,
    way=POLYGONS,
)
LINES = columns(
    osm_id=LONG,
    country_code=TEXT,
    layer=TEXT,
    name=TEXT,
    kind=TEXT,
    tags=TAGS,
    way=LINE,
)
POINTS = columns(
    osm_id=LONG,
    country_code=TEXT,
    layer=TEXT,
    name=TEXT,
    kind=TEXT,
    addr_street=TEXT,
    addr_postcode=TEXT,
    addr_city=TEXT,
    addr_unit=TEXT,
    tags=TAGS,
    way=POINT,
)
BUILDINGS = columns(
    osm_id=LONG,
    country_code=TEXT,
    name=TEXT,
    kind=TEXT,
    housenumber=TEXT,
    addr_street=TEXT,
    addr_postcode=TEXT,
    addr_unit=TEXT,
    way=POLYGONS,
)
STREET_MEMBERS = columns(
    rel_osm_id=LONG,
    country_code=TEXT,
    name=TEXT,
    addr_postcode=TEXT,
    member_osm_id=LONG,
    member_role=TEXT,
    tags=TAGS,
)

# Final objects. All seven types share one schema; columns that do not apply to a type are null.
OBJECT_TYPES = (
    "country",
    "state",
    "city",
    "street",
    "building",
    "natural_feature",
    "postcode",
)
# Object types whose names are validated.
NAMED_TYPES = ("state", "city", "street", "natural_feature")
OBJECT_CORE = columns(
    internal_id=LONG,
    country_code=TEXT,
    object_type=TEXT,
    osm_id=LONG,
    compact_id=LONG,
    street_id=LONG,
    name=TEXT,
    place=TEXT,
    admin_level=INT,
    kind=TEXT,
    country_osm_id=LONG,
    state_osm_id=LONG,
    county_osm_id=LONG,
    city_osm_id=LONG,
    district_osm_id=LONG,
    housenumber=TEXT,
    unit=TEXT,
    postcode=TEXT,
    importance=DOUBLE,
    tags=TAGS,
    lon=DOUBLE,
    lat=DOUBLE,
    updated_at=TIME,
)
OBJECTS = columns(
    OBJECT_CORE,
    street_osm_id=LONG,
    osm_ids=ArrayType(LONG),
    rel_osm_ids=ArrayType(LONG),
    city_area=DOUBLE,
    postcodes=ArrayType(TEXT),
    geometry=GEOMETRY,
    deleted_at=TIME,
    validation_status=INT,
    validation_score=DOUBLE,
)
REGISTRY = columns(
    internal_id=LONG, object_type=TEXT, osm_id=LONG, deleted_at=TIME, country_code=TEXT
)
ALIASES = columns(osm_id=LONG, internal_id=LONG, country_code=TEXT)
FLAGS = columns(
    id=TEXT,
    internal_id=LONG,
    country_code=TEXT,
    source=TEXT,
    flag_type=TEXT,
    old_value=TEXT,
    new_value=TEXT,
    detected_at=TIME,
    run_id=TEXT,
    object_type=TEXT,
    osm_id=LONG,
    updated_at=TIME,
)

# External sources.
WIKI_ARTICLES = columns(wd_page_title=TEXT, lang=TEXT, title=TEXT, importance=DOUBLE)
GAZETTEER = columns(
    place_id=LONG,
    name=TEXT,
    lat=DOUBLE,
    lon=DOUBLE,
    feature_class=TEXT,
    feature_code=TEXT,
    country_code=TEXT,
    population=LONG,
)
