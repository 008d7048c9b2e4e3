"""Build the queue of flagged objects for manual review."""

from pyspark.sql import DataFrame

from placeloom.operators.numbering import with_row_number
from placeloom.operators.relational import summarize, union_all
from placeloom.plans.validation import names
from placeloom.storage.scratch import materialize


def find_flagged_objects(
    stored: DataFrame, dumps: DataFrame, wiki: DataFrame, gazetteer: DataFrame
) -> DataFrame:
    """Return the dump objects flagged by any check, with their `reasons` sorted alphabetically."""
    flagged_by_reason = {
        "gazetteer": names.gazetteer_mismatches(dumps, gazetteer),
        "renamed": names.detect_incremental_changes(stored, dumps).where(
            "old_value IS NOT NULL"
        ),
        "rules": names.apply_rules(dumps).where(f"validation_status > {names.FINE}"),
        "wiki": names.wiki_mismatches(dumps, wiki),
    }
    all_flags = union_all(
        df.selectExpr("internal_id", f"'{reason}' AS reason")
        for reason, df in flagged_by_reason.items()
    )
    return dumps.join(
        summarize(
            all_flags, ["internal_id"], reasons="sort_array(collect_set(reason))"
        ),
        "internal_id",
    )


def build_review_queue(flagged: DataFrame) -> DataFrame:
    """Rank flagged objects within each country by descending importance, nulls last."""
    output_columns = ("internal_id", "country_code", "object_type", "name", "reasons")
    entries = materialize(flagged.selectExpr(*output_columns, "importance"))
    ranked = with_row_number(
        entries, ["country_code"], ["importance IS NULL", "-importance", "internal_id"]
    )
    return ranked.selectExpr(*output_columns, "position AS queue_position")
