"""Build country dumps from raw elements and publish them to the store."""

import logging
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries
from placeloom.plans.hierarchy.build import AddressBuild
from placeloom.plans.hierarchy.ids import KnownIds
from placeloom.plans.hierarchy.importance import Weights, stage_article_importance
from placeloom.plans.importing.job import READERS, import_layers
from placeloom.plans.importing.mapping_file import ADDRESS_RULES
from placeloom.plans.importing.rules import ImportRules
from placeloom.plans.publishing import dumps
from placeloom.plans.publishing.checks import Checks
from placeloom.plans.publishing.restore import restoring
from placeloom.plans.publishing.store import Store
from placeloom.storage.scratch import scratch_scope, create_temporary_folder

log = logging.getLogger(__name__)


class Recipe(NamedTuple):
    """Extraction settings: import rules, ranking weights, and whether to dissolve streets and buildings."""

    rules: ImportRules = ADDRESS_RULES
    weights: Weights = Weights()
    dissolve: bool = False


def extract(
    spark: SparkSession,
    source_dir: str,
    dumps_dir: str,
    codes: countries.CountryCodes,
    id_offset: int = 0,
    wiki: DataFrame | None = None,
    source_format: str = "parquet",
    known: KnownIds | None = None,
    recipe: Recipe = Recipe(),
) -> list[dumps.Dump]:
    """Filter, import, build and export one or more countries. Each country's ids continue from `id_offset`.

    If `known` is given (see `Store.known_ids`), existing objects keep their internal ids and only new objects get new ones.
    Raises `FileNotFoundError` if a country has no nodes, since its empty dump would delete it from the store.
    """
    codes = countries.normalize(codes)
    with scratch_scope(spark):
        elements = READERS[source_format](spark, source_dir, codes)
        if missing_codes := [
            code
            for code in codes
            if countries.only(elements.positions(), code).isEmpty()
        ]:
            raise FileNotFoundError(
                f"{source_dir} holds no nodes of {', '.join(missing_codes)}"
            )
        layers = import_layers(elements, recipe.rules).write(
            create_temporary_folder(spark, "import").path, codes
        )
        build = AddressBuild(layers, wiki, recipe.weights, recipe.dissolve)
        return dumps.export(build.tables(id_offset, known=known), dumps_dir, codes)


def extract_and_publish(
    spark: SparkSession,
    source_dir: str,
    dumps_dir: str,
    store_dir: str,
    codes: countries.CountryCodes,
    wiki: DataFrame | None = None,
    source_format: str = "parquet",
    checks: Checks = Checks(),
    keep_ids: bool = False,
    follow_members: bool = False,
    recipe: Recipe = Recipe(),
) -> dict[str, int]:
    """Extract, check and restore countries sequentially, continuing ids from the registry's highest id.

    With `keep_ids`, objects already in the store keep their internal ids. The registry then no longer
    grows on every reload, so compact ids continue from the highest one in other countries instead.
    `follow_members` implies `keep_ids`, but matches streets and buildings by their members.
    Unsupported codes are logged and skipped. A failure aborts the run, and countries that already
    finished stay published. Returns the id offset used for each processed country.
    """
    store = Store(spark, store_dir)
    codes = countries.to_unique_uppercase(codes)
    offsets = {}
    keep_ids = keep_ids or follow_members
    checks = replace(checks, ids_follow_members=follow_members)
    with restoring(store, codes, checks=checks) as restorer, scratch_scope(spark):
        # The wiki data is global, so compute article importance once and reuse it for all countries.
        importance_df = None if wiki is None else stage_article_importance(wiki)
        for code in codes:
            if code not in countries.PRIMARY_LANGUAGE:
                log.warning("skipping %s, which is not a supported country", code)
                continue
            known_ids = store.known_ids(code, follow_members) if keep_ids else None
            offsets[code] = (
                store.highest_compact_id(but_for=code)
                if keep_ids
                else store.next_offset()
            )
            log.info("extracting %s with id offset %d", code, offsets[code])
            (dump,) = extract(
                spark,
                source_dir,
                dumps_dir,
                code,
                offsets[code],
                importance_df,
                source_format,
                known_ids,
                recipe,
            )
            restorer.restore(dump)
    return offsets
