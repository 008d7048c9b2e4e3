"""Merge country dumps into the store without losing or duplicating rows if a run is interrupted.

Plain files have no transactions, so each country is restored in two idempotent phases:

1. Its ids are registered and its street and building partitions are overwritten. Concurrently, the
   changes to the shared tables, which depend on the store's current state, are computed and staged.
2. The staged partitions replace the stored ones.

A journal in the store records each run's progress. The next run first completes any partially restored
country, from the start of the interrupted phase, and skips the dumps that were already restored.
If that country's dump no longer exists, any other dump of the same country supersedes it.
"""

import json
import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from placeloom import countries, schemas
from placeloom.functions.sql import literal, one_of
from placeloom.operators.relational import union_all
from placeloom.plans.publishing import merge
from placeloom.plans.publishing.checks import Checks, DumpRejectedError
from placeloom.plans.publishing.dumps import Dump, MissingDumpError
from placeloom.plans.publishing.store import BUCKETED_ALIASES_SCHEMA, Store
from placeloom.plans.validation import names
from placeloom.session import run_concurrently
from placeloom.storage import partitioned
from placeloom.storage.files import ManagedFolder
from placeloom.storage.lease import Lease

log = logging.getLogger(__name__)

BULK_WRITTEN = "streets and buildings written"
CHANGES_STAGED = "changes staged"
CHANGES_APPLIED = "changes applied"

Progress = Callable[[str, str], None]


def log_progress(code: str, step: str) -> None:
    log.info("%s: %s", code, step)


class _Journal:
    """Progress markers for the current run. An unfinished run is resumed rather than restarted."""

    def __init__(self, store: Store):
        self._files = store.files
        runs_folder = f"{store.root}/_restores"
        runs = self._files.names(runs_folder)
        if not runs or self._files.exists(f"{runs_folder}/{runs[-1]}/finished"):
            runs.append(f"{int(runs[-1]) + 1 if runs else 1:08d}")
        self.run = runs[-1]
        self.folder = f"{runs_folder}/{runs[-1]}"

    def note(self, name: str, **metadata: object) -> None:
        self._files.write_text(f"{self.folder}/{name}.draft", json.dumps(metadata))
        self._files.publish(f"{self.folder}/{name}.draft", f"{self.folder}/{name}")

    def has(self, name: str) -> bool:
        return self._files.exists(f"{self.folder}/{name}")

    def facts(self, name: str) -> dict:
        return json.loads(self._files.read_text(f"{self.folder}/{name}"))

    def left_halfway(self) -> list[str]:
        started = (
            name.removesuffix(".begun")
            for name in self._files.names(self.folder)
            if name.endswith(".begun")
        )
        return [entry for entry in started if not self.has(f"{entry}.done")]


class Restorer:
    """Restores dumps sequentially while holding the store's lease. See `restoring`."""

    def __init__(self, store: Store, lease: Lease, progress: Progress, checks: Checks):
        self._store = store
        self._lease = lease
        self._progress = progress
        self._checks = checks
        self._journal = _Journal(store)

    def restore(self, dump: Dump) -> dict[str, int]:
        """Validate a dump, replace its country's rows, and return the row counts of the seven object tables.

        If the dump is rejected, `DumpRejectedError` is raised before the store is modified.
        """
        entry = f"{dump.code}-{dump.seal}"
        if not self._journal.has(f"{entry}.begun"):
            self._checks.admit(self._store, dump, f"{entry}-{self._journal.run}")
            self._journal.note(
                f"{entry}.begun",
                root=dump.root,
                code=dump.code,
                validate=self._checks.validate,
            )
        for incomplete_entry in self._journal.left_halfway():
            if incomplete_entry != entry and incomplete_entry.startswith(dump.code):
                self._journal.note(f"{incomplete_entry}.done", superseded=True)
        if not self._journal.has(f"{entry}.done"):
            self._load_and_apply(entry, dump)
        counts = self._store.row_counts()
        log.info("rows after restoring %s: %s", dump.code, counts)
        return counts

    def resume(self, pending_codes: list[str]) -> None:
        """Complete a partially restored country. If its dump is missing or rejected, it must be in `pending_codes`."""
        for entry in self._journal.left_halfway():
            if self._journal.has(f"{entry}.staged"):
                self._apply(entry, **self._journal.facts(f"{entry}.staged"))
        for metadata in [
            self._journal.facts(f"{entry}.begun")
            for entry in self._journal.left_halfway()
        ]:
            try:
                self.restore(
                    Dump(self._store.spark, metadata["root"], metadata["code"])
                )
            except (MissingDumpError, DumpRejectedError) as error:
                if metadata["code"] not in pending_codes:
                    error.add_note(
                        f"{metadata['code']} is half restored, so any run must offer a dump of it"
                    )
                    raise

    def finish(self) -> None:
        if not self._journal.left_halfway():
            self._journal.note("finished")

    def _load_and_apply(self, entry: str, dump: Dump) -> None:
        self._lease.check()
        objects = dump.objects()
        if self._journal.facts(f"{entry}.begun")["validate"]:
            objects = names.apply_rules(objects).unionByName(
                objects.where(f"NOT {names.IS_NAMED_TYPE}")
            )
        staging = ManagedFolder(self._store.spark, self._journal.folder, dump.code)
        try:
            plan = self._load_and_stage(dump, objects, staging)
        except BaseException:
            staging.discard()
            raise
        self._journal.note(f"{entry}.staged", **plan)
        self._progress(dump.code, CHANGES_STAGED)
        self._apply(entry, **plan)
        staging.discard()

    def _load_and_stage(
        self, dump: Dump, objects: DataFrame, staging: ManagedFolder
    ) -> dict:
        store = self._store
        shared, bulk, postcodes = (
            objects.where(one_of("object_type", types))
            for types in (merge.SHARED_TYPES, merge.BULK_TYPES, ["postcode"])
        )

        def stage_objects() -> list[str]:
            features = store.features_without([dump.code])
            other_country_objects = store.objects(merge.SHARED_TYPES).where(
                f"country_code != {literal(dump.code)}"
            )
            new_objects = merge.find_new_objects(other_country_objects, shared)
            union_all([features.rows, new_objects, postcodes]).write.parquet(
                f"{staging.path}/objects"
            )
            return features.codes

        def stage_aliases() -> list[tuple[str, int]]:
            aliases, partitions = merge.upsert_aliases(
                store.filed_aliases(), dump.aliases()
            )
            aliases.write.parquet(f"{staging.path}/aliases")
            return partitions

        feature_codes, alias_buckets, *_ = run_concurrently(
            store.spark,
            [
                stage_objects,
                stage_aliases,
                lambda: store.register(dump.registry()),
                lambda: store.replace_objects(bulk, merge.BULK_TYPES, [dump.code]),
            ],
        )
        self._progress(dump.code, BULK_WRITTEN)
        return {
            "code": dump.code,
            "staging": staging.name,
            "feature_codes": feature_codes,
            "buckets": alias_buckets,
        }

    def _apply(
        self,
        entry: str,
        code: str,
        staging: str,
        feature_codes: list[str],
        buckets: list[tuple],
    ) -> None:
        self._lease.check()
        store = self._store
        staging_dir = f"{self._journal.folder}/{staging}"
        objects = partitioned.read(
            store.spark, f"{staging_dir}/objects", schemas.OBJECTS
        )
        aliases = partitioned.read(
            store.spark, f"{staging_dir}/aliases", BUCKETED_ALIASES_SCHEMA
        )
        run_concurrently(
            store.spark,
            [
                lambda: store.replace_objects(
                    objects, (*merge.SHARED_TYPES, "postcode"), [code]
                ),
                lambda: store.replace_objects(
                    objects, ["natural_feature"], feature_codes
                ),
                lambda: store.replace_aliases(aliases, buckets),
            ],
        )
        self._progress(code, CHANGES_APPLIED)
        self._journal.note(f"{entry}.done")


@contextmanager
def restoring(
    store: Store,
    codes: countries.CountryCodes,
    progress: Progress = log_progress,
    checks: Checks = Checks(),
) -> Iterator[Restorer]:
    """Acquire the store's write lease to restore the countries in `codes`. Raises `LeaseError` if it is already held.

    `progress` is called with the country code and step name after each step completes.
    """
    with store.lease() as lease:
        restorer = Restorer(store, lease, progress, checks)
        restorer.resume(countries.to_unique_uppercase(codes))
        yield restorer
        restorer.finish()


def restore(
    spark: SparkSession,
    dumps_dir: str,
    store_dir: str,
    codes: countries.CountryCodes,
    progress: Progress = log_progress,
    checks: Checks = Checks(),
) -> dict[str, dict[str, int]]:
    """Restore countries in the given order and return the store's row counts after each.

    A missing dump raises an error before the store is modified. Dumps that fail `checks` are skipped
    and reported in a single `DumpRejectedError` after the others have been restored.
    """
    dumps = {code: Dump(spark, dumps_dir, code) for code in countries.normalize(codes)}
    counts = {}
    conflicts = {}
    with restoring(Store(spark, store_dir), dumps, progress, checks) as restorer:
        for code, dump in dumps.items():
            try:
                counts[code] = restorer.restore(dump)
            except DumpRejectedError as error:
                conflicts |= error.clashes
    if conflicts:
        raise DumpRejectedError(conflicts)
    return counts
