"""Registry synchronisation jobs over ``registry_copies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registry as reg
from ..session import ensure_checkpoint_dir
from ..sources.tables import read_table
from ..sources.versions import write_version


def _copies(spark, base):
    return read_table(spark, base, "registry_copies")


def dedupe_registry(spark: SparkSession, base: str) -> DataFrame:
    return reg.dedupe(_copies(spark, base)).select("side", "valve_id", "seq", "copies")


def registry_diff(spark: SparkSession, base: str) -> DataFrame:
    return reg.registry_diff(reg.compare(reg.dedupe(_copies(spark, base))))


def registry_diff_summary(spark: SparkSession, base: str) -> DataFrame:
    return reg.diff_summary(registry_diff(spark, base))


def registry_two_way_sync(spark: SparkSession, base: str) -> DataFrame:
    return reg.merged_registry(reg.compare(reg.dedupe(_copies(spark, base))))


def run_registry_sync(spark: SparkSession, base: str, sheet_out: str, base_out: str) -> dict:
    """Publish the merged registry to both sides, sorted by key, and return the summary.

    Both copies are read before anything is written: if either read fails
    the exception stops the sync and neither side changes.  The merge is
    checkpointed once and written as a new version on each side (readers
    take the newest), so both sides hold the same rows.
    """
    copies = _copies(spark, base)
    present = {r["side"] for r in copies.select("side").distinct().collect()}
    missing = {reg.LEFT, reg.RIGHT} - present
    if missing:
        raise RuntimeError(f"registry side(s) not readable: {sorted(missing)}")
    compared = reg.compare(reg.dedupe(copies))
    ensure_checkpoint_dir(spark)
    merged = reg.merged_registry(compared).drop("action").orderBy("valve_id").checkpoint()
    write_version(merged, sheet_out)
    write_version(merged, base_out)
    summary = reg.diff_summary(reg.registry_diff(compared)).first().asDict()
    return summary


def key_constraint_check(spark: SparkSession, base: str) -> DataFrame:
    from ..operators.constraints import DECLARED_KEYS, key_constraint_check as check

    tables = {t: read_table(spark, base, t) for t in {t for t, _ in DECLARED_KEYS}}
    return check(tables)


# The de-duplicated registry stated in SQL over registry_copies, used to test the job.
DEDUPE_REGISTRY_SQL = """
SELECT side, trim(valve_id) AS valve_id, max(seq) AS seq, count(*) AS copies
FROM registry_copies
WHERE valve_id IS NOT NULL AND trim(valve_id) <> ''
GROUP BY side, trim(valve_id)
"""

# The key-constraint check stated in SQL over the side tables.
KEY_CONSTRAINT_CHECK_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, '{c}' AS column_name,
       (SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL GROUP BY {c} HAVING count(*) > 1)) AS duplicated_values,
       (SELECT count(*) FROM {t} WHERE {c} IS NULL) AS null_rows
"""
    for t, c in [
        ("portfolio", "record_id"), ("portfolio", "project_no"), ("submissions", "id"),
        ("usage_requests", "request_id"), ("registry_copies", "valve_id"), ("project_folders", "name"),
    ]
)
