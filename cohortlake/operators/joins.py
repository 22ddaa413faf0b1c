"""Joins of a large table to a lookup table, safe against size and skew.

``lookup_join`` broadcasts the lookup side only after counting it against a
row limit.  Beyond the limit it shuffles both sides, and keys of the large
side that hold more rows than one task should process are salted: their rows
are spread over several salt values and the matching lookup rows are
replicated once per salt, so no single task receives a hot key's rows.  The
hot-key list itself is bounded (at most ``total rows / hot_key_rows`` keys),
which is what makes broadcasting it safe.  In a left join that is not
null-safe, rows with a null key cannot match and skip the shuffle, so a
flood of missing keys never lands in one task either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Lookup tables up to this many rows are broadcast to every task.
BROADCAST_ROWS = 2_000_000
# A key of the large side with more rows than this is split over salts.
HOT_KEY_ROWS = 5_000_000


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (default BROADCAST_ROWS)."""
    if max_rows is None:
        max_rows = BROADCAST_ROWS
    return df.count() <= max_rows


def _renamed(dim: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, dict[str, str]]:
    names = {k: f"_lookup_{k}" for k in keys}
    return dim.select(*[F.col(c).alias(names.get(c, c)) for c in dim.columns]), names


def _condition(big: DataFrame, dim: DataFrame, keys: Sequence[str], names: dict[str, str], null_safe: bool):
    cond = None
    for k in keys:
        part = big[k].eqNullSafe(dim[names[k]]) if null_safe else big[k] == dim[names[k]]
        cond = part if cond is None else cond & part
    return cond


def hot_keys(big: DataFrame, keys: Sequence[str], hot_key_rows: int | None = None) -> DataFrame | None:
    """Keys of ``big`` holding more than ``hot_key_rows`` rows, with a salt count each.

    The count is a map-side-combined aggregate over the key columns only.  The
    result is collected (it has at most ``total / hot_key_rows`` rows) and
    returned as a local DataFrame, or None when no key is hot.
    """
    keys = list(keys)
    if hot_key_rows is None:
        hot_key_rows = HOT_KEY_ROWS
    rows = big.groupBy(*keys).count().filter(F.col("count") > hot_key_rows).collect()
    if not rows:
        return None
    spark = big.sparkSession
    schema = T.StructType(big.select(*keys).schema.fields + [T.StructField("_salts", T.IntegerType())])
    data = [tuple(r[k] for k in keys) + (-(-r["count"] // hot_key_rows),) for r in rows]
    return spark.createDataFrame(data, schema)


def lookup_join(
    big: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    salt_by: Sequence[str] | None = None,
    broadcast_rows: int | None = None,
    hot_key_rows: int | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join ``big`` to ``dim`` on same-named ``keys`` (inner or left).

    ``dim`` must hold at most one row per key.  The key columns appear once in
    the result, taken from ``big``.  ``salt_by`` names columns of ``big`` whose
    hash spreads a hot key's rows; the salt is a pure function of the row, so a
    recomputed task gets the same salt.  ``small`` passes a size check the
    caller already made with ``fits_broadcast`` (for a lookup reused many
    times, such as a stream's static side); by default ``dim`` is counted.
    The limits default to BROADCAST_ROWS and HOT_KEY_ROWS.
    """
    if how not in ("inner", "left"):
        raise ValueError("lookup_join supports inner and left joins")
    keys = list(keys)
    renamed, names = _renamed(dim, keys)
    if small is None:
        small = fits_broadcast(dim, broadcast_rows)
    if small:
        side = F.broadcast(renamed)
        joined = big.join(side, _condition(big, side, keys, names, null_safe), how)
        return joined.drop(*names.values())

    if how == "left" and not null_safe:
        # A null key never matches; such rows skip the shuffle instead of all
        # hashing to one task.
        has_key = None
        for k in keys:
            part = F.col(k).isNotNull()
            has_key = part if has_key is None else has_key & part
        unmatched = big.filter(~has_key).select(
            *big.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields if f.name not in keys]
        )
        matched = _shuffled_join(big.filter(has_key), renamed, names, keys, how, null_safe, salt_by, hot_key_rows)
        return matched.select(*unmatched.columns).unionByName(unmatched)
    return _shuffled_join(big, renamed, names, keys, how, null_safe, salt_by, hot_key_rows)


def _shuffled_join(big, renamed, names, keys, how, null_safe, salt_by, hot_key_rows) -> DataFrame:
    """Shuffle join on the keys, salting hot keys of ``big`` when ``salt_by`` is given.

    The hint keeps Spark from broadcasting a lookup side that it takes for small.
    """
    dim_columns = [c for c in renamed.columns if c not in names.values()]
    hot = hot_keys(big, keys, hot_key_rows) if salt_by else None
    if hot is None:
        renamed = renamed.hint("merge")
        joined = big.join(renamed, _condition(big, renamed, keys, names, null_safe), how)
        return joined.drop(*names.values()).select(*big.columns, *dim_columns)

    def matches(left, left_cols, right, right_cols):
        cond = None
        for a, b in zip(left_cols, right_cols):
            part = left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]
            cond = part if cond is None else cond & part
        return cond

    hot_big = F.broadcast(hot.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], "_salts"))
    salted_big = (
        big.join(hot_big, matches(big, keys, hot_big, [f"_hot_{k}" for k in keys]), "left")
        .withColumn(
            "_salt",
            F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(
                F.pmod(F.xxhash64(*[F.col(c) for c in salt_by]), F.col("_salts")).cast("int")
            ),
        )
        .drop("_salts", *[f"_hot_{k}" for k in keys])
    )
    hot_dim = F.broadcast(hot.select(*[F.col(k).alias(f"_hotdim_{k}") for k in keys], "_salts"))
    salted_dim = (
        renamed.join(hot_dim, matches(renamed, [names[k] for k in keys], hot_dim, [f"_hotdim_{k}" for k in keys]), "left")
        .withColumn("_lookup_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts", *[f"_hotdim_{k}" for k in keys])
        .hint("merge")
    )
    cond = _condition(salted_big, salted_dim, keys, names, null_safe) & (
        salted_big["_salt"] == salted_dim["_lookup_salt"]
    )
    joined = salted_big.join(salted_dim, cond, how)
    return joined.drop(*names.values(), "_salt", "_lookup_salt").select(*big.columns, *dim_columns)
