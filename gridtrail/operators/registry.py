"""The valve registry kept in two copies (``sheet`` and ``base``).

Both copies carry the same 24 text attributes under a ``valve_id`` sync
key.  De-duplication is one aggregate per (side, key) that keeps the row
with the largest ``seq``; partial aggregation runs map-side, so even a key
repeated in a third of the rows ships one struct per task.  After it each
side is unique per key, so the comparison is a one-to-one full outer join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The registry attributes, in table column order.
ATTRIBUTES = [
    "designation", "valve_kind", "valve_type", "design", "project", "dn", "pressure_mpa", "max_dp_mpa",
    "temp_c", "mass_spec_kg", "mass_fat_kg", "length_mm", "height_mm", "kv", "material", "site",
    "safety_class", "pressure_class", "control_type", "motor_kw", "kks", "system", "building", "connection",
]

LEFT, RIGHT = "sheet", "base"


def dedupe(copies: DataFrame) -> DataFrame:
    """One row per (side, trimmed valve_id): the entry with the largest seq.

    Output: side, valve_id, seq, copies, and the attributes of the kept row.
    """
    keyed = copies.withColumn("valve_id", F.trim("valve_id")).where(
        F.col("valve_id").isNotNull() & (F.col("valve_id") != "")
    )
    kept = keyed.groupBy("side", "valve_id").agg(
        F.max_by(F.struct("seq", *ATTRIBUTES), "seq").alias("row"),
        F.count(F.lit(1)).alias("copies"),
    )
    return kept.select(
        "side", "valve_id", F.col("row.seq").alias("seq"), "copies", *[F.col(f"row.{a}").alias(a) for a in ATTRIBUTES]
    )


def _norm(c: Column) -> Column:
    return F.coalesce(F.trim(c), F.lit(""))


def compare(deduped: DataFrame) -> DataFrame:
    """Full outer join of the two sides with class and differing fields.

    Output: valve_id, class, diff_fields, and l_<attr> / r_<attr> values.
    """
    left = deduped.where(F.col("side") == LEFT).select(
        "valve_id", F.lit(True).alias("in_left"), *[F.col(a).alias(f"l_{a}") for a in ATTRIBUTES]
    )
    right = deduped.where(F.col("side") == RIGHT).select(
        "valve_id", F.lit(True).alias("in_right"), *[F.col(a).alias(f"r_{a}") for a in ATTRIBUTES]
    )
    j = left.join(right, on="valve_id", how="full_outer")
    both = F.col("in_left").isNotNull() & F.col("in_right").isNotNull()
    diffs = F.filter(
        F.array(*[F.when(_norm(F.col(f"l_{a}")) != _norm(F.col(f"r_{a}")), F.lit(a)) for a in ATTRIBUTES]),
        lambda x: x.isNotNull(),
    )
    diff_fields = F.when(both, diffs).otherwise(F.array().cast("array<string>"))
    j = j.withColumn("diff_fields", diff_fields)
    cls = (
        F.when(F.col("in_right").isNull(), "left_only")
        .when(F.col("in_left").isNull(), "right_only")
        .when(F.size("diff_fields") > 0, "different")
        .otherwise("same")
    )
    return j.withColumn("class", cls)


def registry_diff(compared: DataFrame) -> DataFrame:
    return compared.select("valve_id", "class", "diff_fields")


def diff_summary(diff: DataFrame) -> DataFrame:
    """One row of class counts and the merged size."""
    return diff.agg(
        *[F.count(F.when(F.col("class") == c, 1)).alias(c) for c in ("left_only", "right_only", "different", "same")],
        F.count(F.lit(1)).alias("merged"),
    )


ACTIONS = {"left_only": "copy_to_base", "right_only": "copy_to_sheet", "different": "update_base", "same": "none"}


def merged_registry(compared: DataFrame) -> DataFrame:
    """The registry both copies end with: the sheet wins, nothing is deleted."""
    action = F.lit(None).cast("string")
    for cls, act in ACTIONS.items():
        action = F.when(F.col("class") == cls, act).otherwise(action)

    def value(a):
        v = F.when(F.col("class") == "right_only", F.col(f"r_{a}")).otherwise(F.col(f"l_{a}"))
        v = F.trim(v)
        return F.when(v != "", v).alias(a)

    return compared.select("valve_id", action.alias("action"), *[value(a) for a in ATTRIBUTES])
