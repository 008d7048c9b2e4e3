"""The command line for the recurring jobs. Cluster settings come from `spark-submit` as usual."""

import logging
import tomllib
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries, schemas
from placeloom.models import language
from placeloom.models.open_set import OpenSetDetector
from placeloom.plans.hierarchy import dissolving
from placeloom.plans.hierarchy.importance import Weights
from placeloom.plans.hierarchy.objects import to_plane
from placeloom.plans.importing import assembly, mapping_file, repair
from placeloom.plans.importing.job import READERS, import_files
from placeloom.plans.publishing import database, dumps, extraction
from placeloom.plans.publishing.checks import Checks
from placeloom.plans.publishing.merge import BULK_TYPES
from placeloom.plans.publishing.restore import restore
from placeloom.plans.publishing.standalone import StandaloneDump
from placeloom.plans.publishing.store import Store
from placeloom.plans.search import addresses
from placeloom.plans.search.map_index import MapIndex
from placeloom.plans.validation import anomalies, integrity, languages, names, phase
from placeloom.plans.validation.feedback import ReviewedModel
from placeloom.plans.validation.flags import FlagTable
from placeloom.session import create_session
from placeloom.sources import gazetteer, wiki_dump
from placeloom.storage import partitioned
from placeloom.storage.files import Files
from placeloom.storage.scratch import materialize

log = logging.getLogger(__name__)

PATH_ARG_HELP = {
    "source": "folder of the input files",
    "target": "folder of the table to write",
    "dumps": "folder of the country dumps",
    "store": "folder of the live store",
    "wiki": "article table written by load-wiki",
    "gazetteer": "place table written by load-gazetteer",
    "checks": "folder of the flags table, the validated objects and the models",
    "verdicts": "Parquet table of internal_id and verdict (confirmed, false_positive or unclear)",
    "requests": "Parquet table with country_code, city_name, street_name and housenumber",
    "mapping": "TOML file of the import's filter, tables and columns; by default the one for addresses",
    "weights": f"TOML file with any of {', '.join(Weights._fields)}",
    "index": "folder written by index-map",
    "windows": "Parquet table with xmin, ymin, xmax and ymax in the web mercator plane",
}


def _wiki(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        partitioned.read(spark, args.wiki, schemas.WIKI_ARTICLES) if args.wiki else None
    )


def _read_gazetteer(spark: SparkSession, args: Namespace) -> DataFrame | None:
    return (
        partitioned.read(spark, args.gazetteer, schemas.GAZETTEER)
        if args.gazetteer
        else None
    )


def _checks(spark: SparkSession, args: Namespace) -> Checks:
    flags = FlagTable(spark, f"{args.checks}/flags") if args.checks else None
    outside = _wiki(spark, args), _read_gazetteer(spark, args)
    return Checks(
        args.key_checks, args.validation, flags, *outside, args.follow_members
    )


def _load_extraction_config(spark: SparkSession, args: Namespace) -> extraction.Recipe:
    if args.weights and not Files(spark, args.weights).exists(args.weights):
        raise FileNotFoundError(args.weights)
    return extraction.Recipe(
        (
            mapping_file.load(spark, args.mapping)
            if args.mapping
            else mapping_file.ADDRESS_RULES
        ),
        Weights(
            **(
                tomllib.loads(Files(spark, args.weights).read_text(args.weights))
                if args.weights
                else {}
            )
        ),
        args.dissolve,
    )


def load_wiki(spark: SparkSession, args: Namespace) -> None:
    """Load article importances from *.sql.gz dumps."""
    log.info(
        "loaded %d articles",
        wiki_dump.load_wiki_dump(spark, args.source, args.target).count(),
    )


def load_gazetteer(spark: SparkSession, args: Namespace) -> None:
    """Load places from per-country *.zip archives."""
    layout = (
        gazetteer.GEONAMES_LAYOUT
        if args.layout == "geonames"
        else gazetteer.PLAIN_LAYOUT
    )
    log.info(
        "loaded %d places",
        gazetteer.load_gazetteer(spark, args.source, args.target, layout).count(),
    )


def import_map(spark: SparkSession, args: Namespace) -> None:
    """Import countries' map extracts into the tables that a mapping file declares."""
    tables = import_files(
        spark, args.source, args.mapping, args.target, args.countries, args.format
    )
    log.info(
        "the tables now hold %s", {name: rows.count() for name, rows in tables.items()}
    )


def repair_areas(spark: SparkSession, args: Namespace) -> None:
    """Write all areas of map extracts as valid polygons, and those that cannot be built with their reason."""
    elements = READERS[args.format](spark, args.source, args.countries)
    lines = materialize(
        assembly.assemble_lines(elements.distinct().ways, elements.positions())
    )
    repairs = repair.repair(
        repair.candidate_lines(lines, elements.distinct().relations)
    )
    repairs.save(args.target)
    log.info(
        "areas by status: %s", dict(repairs.report.groupBy("status").count().collect())
    )


def extract(spark: SparkSession, args: Namespace) -> None:
    """Turn countries' map extracts into dumps."""
    known = (
        Store(spark, args.keep_ids_of).known_ids(args.countries, args.follow_members)
        if args.keep_ids_of
        else None
    )
    extraction.extract(
        spark,
        args.source,
        args.dumps,
        args.countries,
        args.id_offset,
        _wiki(spark, args),
        args.format,
        known,
        _load_extraction_config(spark, args),
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Check the keys of dumps, and their names against rules, the encyclopedia and the gazetteer."""
    objects = dumps.read_objects(spark, args.dumps, args.countries)
    _, flags = phase.validate(
        objects,
        _wiki(spark, args),
        _read_gazetteer(spark, args),
        args.checks,
        args.skip,
    )
    violations = partitioned.save(
        integrity.find_violations(objects), f"{args.checks}/violations"
    )
    log.info(
        "raised %d flags and found %d violations of keys or references",
        flags.count(),
        violations.count(),
    )


def flag_changes(spark: SparkSession, args: Namespace) -> None:
    """Flag the names that restoring dumps would change, delete or add."""
    changes = names.detect_reload_changes(
        Store(spark, args.store).objects(),
        dumps.read_objects(spark, args.dumps, args.countries),
    )
    FlagTable(spark, f"{args.checks}/flags").append(changes)


def restore_dumps(spark: SparkSession, args: Namespace) -> None:
    """Check dumps and merge them into the store."""
    restore(spark, args.dumps, args.store, args.countries, checks=_checks(spark, args))


def run(spark: SparkSession, args: Namespace) -> None:
    """Extract, check and restore countries in turn."""
    checks = _checks(spark, args)
    extraction.extract_and_publish(
        spark,
        args.source,
        args.dumps,
        args.store,
        args.countries,
        checks.wiki,
        args.format,
        checks,
        args.keep_ids,
        args.follow_members,
        _load_extraction_config(spark, args),
    )


def export_sql(spark: SparkSession, args: Namespace) -> None:
    """Write stored countries as SQL dump text for a spatial database, and verify it."""
    tables = Store(spark, args.store).tables().only(args.countries)
    database.verify(database.export(tables, args.target).only(args.countries), tables)


def export_database(spark: SparkSession, args: Namespace) -> None:
    """Write the whole store as SQL text that sets up an empty spatial database, with keys and indexes."""
    rejected = StandaloneDump.write(
        Store(spark, args.store).tables(), args.target
    ).rejected
    log.info(
        "set apart for their keys: %s",
        {name: rows.count() for name, rows in vars(rejected).items()},
    )


def dissolve(spark: SparkSession, args: Namespace) -> None:
    """Write stored buildings as one valid outline each, and stored streets as networks with their true length."""
    stored = to_plane(
        countries.only(Store(spark, args.store).objects(BULK_TYPES), args.countries)
    )
    dissolving.dissolve_buildings(
        dissolving.explode_member_geometries(stored, "building")
    ).save(f"{args.target}/buildings")
    dissolving.dissolve_streets(
        dissolving.explode_member_geometries(stored, "street")
    ).save(f"{args.target}/streets")


def index_map(spark: SparkSession, args: Namespace) -> None:
    """Index all stored streets and buildings for lookups by position and by street."""
    MapIndex.write(to_plane(Store(spark, args.store).objects(BULK_TYPES)), args.index)


def search_windows(spark: SparkSession, args: Namespace) -> None:
    """Find the indexed streets and buildings in each of a table of map windows."""
    MapIndex.open(spark, args.index).in_windows(
        spark.read.parquet(args.windows)
    ).write.parquet(args.target)


def geocode(spark: SparkSession, args: Namespace) -> None:
    """Find the stored positions of written addresses."""
    addresses.geocode(
        spark.read.parquet(args.requests), Store(spark, args.store).objects()
    ).write.parquet(args.target)


def flag_outliers(spark: SparkSession, args: Namespace) -> None:
    """Flag names that are unlike their neighbours', with the saved model or one refined by new verdicts."""
    objects = dumps.read_objects(spark, args.dumps, args.countries)
    path = f"{args.checks}/name_model"
    peers = materialize(anomalies.build_peer_name_pairs(objects))
    if args.verdicts:
        ReviewedModel.fit(objects, peers, spark.read.parquet(args.verdicts)).save(path)
    judged = ReviewedModel.load(spark, path).judge(objects, peers)
    FlagTable(spark, f"{args.checks}/flags").append(
        anomalies.build_outlier_findings(judged)
    )


def check_languages(spark: SparkSession, args: Namespace) -> None:
    """Flag stored name:XX tags that are in another language."""
    if args.open_set:
        path = f"{args.checks}/open_set_detector"
        detector = OpenSetDetector.load(spark, path) or OpenSetDetector.train(
            _wiki(spark, args), path
        )
    else:
        detector = language.load_or_train(
            f"{args.checks}/language_detector", _wiki(spark, args)
        )
    stored = countries.only(Store(spark, args.store).objects(), args.countries)
    languages.flag_wrong_languages(
        stored, detector, FlagTable(spark, f"{args.checks}/flags")
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="placeloom",
        description="Build, check and publish ranked addresses from map extracts.",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        job: Callable[[SparkSession, Namespace], None],
        *paths: str,
        per_country: bool = True,
    ) -> ArgumentParser:
        options = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        if per_country:
            options.add_argument(
                "countries",
                nargs="+",
                metavar="CC",
                help="two-letter country codes, in any case",
            )
        for path in paths:
            options.add_argument(f"--{path}", required=True, help=PATH_ARG_HELP[path])
        return options

    command(load_wiki, "source", "target", per_country=False)
    command(load_gazetteer, "source", "target", per_country=False).add_argument(
        "--layout", choices=("geonames", "plain"), default="geonames"
    )
    extracting = command(extract, "source", "dumps")
    running = command(run, "source", "dumps", "store")
    importing = command(import_map, "source", "target")
    importing.add_argument("--mapping", help=PATH_ARG_HELP["mapping"])
    for options in (
        extracting,
        running,
        importing,
        command(repair_areas, "source", "target"),
    ):
        options.add_argument("--format", choices=READERS, default="pbf")
    for options in (extracting, running):
        for path in ("wiki", "mapping", "weights"):
            options.add_argument(f"--{path}", help=PATH_ARG_HELP[path])
        options.add_argument(
            "--dissolve",
            action="store_true",
            help="unite the members of streets and buildings",
        )
    extracting.add_argument(
        "--id-offset", type=int, default=0, help="ids start above this number"
    )
    extracting.add_argument(
        "--keep-ids-of",
        metavar="STORE",
        help="objects that this store knows keep their ids",
    )
    running.add_argument(
        "--keep-ids",
        action="store_true",
        help="objects that the store knows keep their ids",
    )
    restoring = command(restore_dumps, "dumps", "store")
    restoring.add_argument("--wiki", help=PATH_ARG_HELP["wiki"])
    for options in (extracting, restoring, running):
        options.add_argument(
            "--follow-members",
            action="store_true",
            help="kept ids survive splits and merges",
        )
    for options in (restoring, running):
        options.add_argument("--gazetteer", help=PATH_ARG_HELP["gazetteer"])
        options.add_argument(
            "--checks", help="folder of the flags table; without it no flags are raised"
        )
        options.add_argument(
            "--validation",
            action=BooleanOptionalAction,
            default=True,
            help="validate names",
        )
        options.add_argument(
            "--key-checks",
            action=BooleanOptionalAction,
            default=True,
            help="refuse colliding ids",
        )
    command(validate, "dumps", "wiki", "gazetteer", "checks").add_argument(
        "--skip", action="store_true", help="mark all as fine"
    )
    command(flag_changes, "dumps", "store", "checks")
    command(check_languages, "store", "wiki", "checks").add_argument(
        "--open-set",
        action=BooleanOptionalAction,
        default=True,
        help="leave names in unlearned languages alone",
    )
    command(flag_outliers, "dumps", "checks").add_argument(
        "--verdicts", help=PATH_ARG_HELP["verdicts"]
    )
    command(export_sql, "store", "target")
    command(export_database, "store", "target", per_country=False)
    command(dissolve, "store", "target")
    command(index_map, "store", "index", per_country=False)
    command(search_windows, "index", "windows", "target", per_country=False)
    command(geocode, "requests", "store", "target", per_country=False)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("placeloom").setLevel(logging.INFO)
    args.job(create_session(), args)
