"""Join helpers for skew handling, salting, size-based broadcasting and null-safe keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import staged

# Four million 8-byte ids make a hash table of about 200 MB at most.
_BROADCAST_IDS = 4_000_000
# Composite keys need about four times as much memory.
_BROADCAST_KEYS = 1_000_000
# Any key outside the N most frequent accounts for less than 1/N of the rows.
_MAX_HOT_KEYS = 10_000
_ROWS_PER_SALT = 2000


def join_skewed(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to `lookup` so that adaptive query execution (AQE) can split hot keys.

    AQE only splits a skewed partition if the join has its own shuffles. That is not the case when
    `lookup` was just grouped by `keys`, or when a later step groups by them. Adding a hash as an
    extra join key forces dedicated shuffles without changing which rows match.
    """
    left, right = (
        df.withColumn("key_hash", F.xxhash64(*keys)) for df in (rows, lookup)
    )
    return left.join(right, ["key_hash", *keys], how).drop("key_hash")


def join_salting_hot_keys(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join `rows` to `lookup`, salting the hot keys to distribute them across tasks.

    Each hot key gets one salt per `_ROWS_PER_SALT` rows, assigned by hashing `spread_by`. Only the
    `lookup` rows for hot keys are replicated. `rows` is scanned twice.
    """
    counts = rows.groupBy(key).count().filter(F.col("count") > _ROWS_PER_SALT)
    hot_keys = counts.orderBy(F.desc("count"), key).limit(_MAX_HOT_KEYS)
    salts = F.broadcast(
        hot_keys.selectExpr(key, f"ceil(count / {_ROWS_PER_SALT}) AS salts")
    )
    row_salt = f"pmod(xxhash64({spread_by}), salts)"
    all_salts = "explode(sequence(0, salts - 1))"
    left, right = (
        df.join(salts, key, "left")
        .fillna({"salts": 1})
        .withColumn("salt", F.expr(salt_expr))
        for df, salt_expr in ((rows, row_salt), (lookup, all_salts))
    )
    return left.join(right, [key, "salt"]).drop("salt", "salts")


def join_salted(
    left: DataFrame, right: DataFrame, key: str, salts: int = 16
) -> DataFrame:
    """Run a salted inner join, for keys whose input fits in one task but whose output does not."""
    salted = left.withColumn("salt", F.pmod(F.hash(*left.columns), F.lit(salts)))
    replicated = right.withColumn("salt", F.expr(f"explode(sequence(0, {salts - 1}))"))
    return salted.join(replicated, [key, "salt"]).drop("salt")


def semi_join_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Semi join the wide `rows` to `ids`, a materialized table with one integer column.

    Triggers a count of `ids`. If it is small enough to broadcast, unmatched rows are dropped in the
    scan stage; otherwise both sides are shuffled. The result is the same either way.
    """
    lookup = F.broadcast(ids) if is_broadcastable(ids) else ids
    return rows.join(lookup, ids.columns, "left_semi")


def is_broadcastable(ids: DataFrame) -> bool:
    """Return whether a narrow, materialized, integer-keyed table is small enough to broadcast."""
    return ids.count() <= _BROADCAST_IDS


def anti_join_stored(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the wide `rows` whose `keys` are not in `existing`. Scans `rows` more than once.

    Only the key columns are compared. A batch is usually almost all new or almost all already
    stored, in which case the smaller set of keys is broadcast; otherwise the rows are shuffled.
    The result is the same either way.
    """
    keys, existing_keys = list(keys), existing.select(
        *keys, F.lit(True).alias("is_known")
    )
    flagged_keys = staged(
        rows.select(*keys).join(existing_keys, keys, "left"), "compared"
    )
    total_count, matched_count = flagged_keys.agg(
        F.count("*"), F.count("is_known")
    ).first()
    if not matched_count:
        return rows
    if matched_count == total_count:
        return rows.limit(0)
    if total_count - matched_count < min(matched_count, _BROADCAST_KEYS):
        new_keys = flagged_keys.filter("is_known IS NULL").select(
            F.struct(*keys).alias("new")
        )
        is_new = F.expr(" AND ".join(f"{key} <=> new.{key}" for key in keys))
        return rows.join(F.broadcast(new_keys), is_new, "left_semi")
    matched_keys = flagged_keys.filter("is_known")
    lookup = (
        F.broadcast(matched_keys) if matched_count <= _BROADCAST_KEYS else matched_keys
    )
    return rows.join(lookup, keys, "left_anti").select(rows.columns)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti join with null-safe equality, so that null keys match each other."""
    right_keys = right.selectExpr(
        *(f"{key} AS wanted_{key}" for key in keys)
    ).distinct()
    return left.join(
        right_keys, F.expr(" AND ".join(f"{key} <=> wanted_{key}" for key in keys)), how
    )
