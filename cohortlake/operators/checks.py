"""Data checks: each returns its violations, so an empty result is a pass.

The generic checks (not null, unique, accepted values and ranges,
relationships, non-null proportion, row predicates, not in the future) take a
table and column names.  The reconciliation checks compare a mart with the
fact it was built from.  ``run_checks`` runs a whole suite at once: the
checks that are counts over one table fold into a single aggregate per table,
so each table is scanned once for them.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlake.functions import epoch_to_utc, month_start, normalize_username
from cohortlake.operators.joins import fits_broadcast, lookup_join
from cohortlake.session import new_run_folder


def _keep(df: DataFrame, keep: Sequence[str] | None, col: str | Sequence[str]) -> list[str]:
    if keep:
        return list(keep)
    return [col] if isinstance(col, str) else list(col)


def check_not_null(df: DataFrame, col: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` is null, repeats kept."""
    return df.filter(F.col(col).isNull()).select(*_keep(df, keep, col))


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-null value of ``col`` occurring more than once, with ``n_records``."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.filter(F.col("n_records") > 1)


def check_unique_combination(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per combination of ``cols`` occurring more than once; nulls group together."""
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n_records"))
    return counts.filter(F.col("n_records") > 1)


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """One row per non-null value of ``col`` outside ``values``, with ``n_records``; exact match."""
    bad = df.filter(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("n_records"))


def _outside(col: Column, min_value=None, max_value=None) -> Column:
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (col < F.lit(min_value))
    if max_value is not None:
        cond = cond | (col > F.lit(max_value))
    return cond


def check_accepted_range(
    df: DataFrame, col: str, min_value=None, max_value=None, keep: Sequence[str] | None = None
) -> DataFrame:
    """Rows where ``col`` is below ``min_value`` or above ``max_value`` (both inclusive
    bounds, either optional); null passes."""
    return df.filter(_outside(F.col(col), min_value, max_value)).select(*_keep(df, keep, col))


def _distinct_keys(parent: DataFrame, field_: str, key: str) -> DataFrame:
    return parent.select(F.col(field_).alias(key)).filter(F.col(key).isNotNull()).distinct()


def _parent_keys(parent: DataFrame, field_: str, key: str) -> DataFrame:
    keys = _distinct_keys(parent, field_, key)
    return F.broadcast(keys) if fits_broadcast(keys) else keys


def check_relationships(
    child: DataFrame, col: str, parent: DataFrame, field_: str, keep: Sequence[str] | None = None
) -> DataFrame:
    """Child rows whose non-null ``col`` has no equal ``field_`` in ``parent``, repeats kept.

    With few enough parent keys to broadcast, the child is read once and not
    shuffled.  Otherwise the offending keys are found on the distinct child
    keys (combined map-side, so a hot key is one row), and the child rows with
    those keys are looked up, a hot key spread by the hash of the kept columns.
    The offending keys are written to a new run folder, so they are found once.
    """
    columns = _keep(child, keep, col)
    rows = child.filter(F.col(col).isNotNull())
    parents = _distinct_keys(parent, field_, col)
    if fits_broadcast(parents):
        return rows.join(F.broadcast(parents), col, "left_anti").select(*columns)
    path = os.path.join(new_run_folder(child.sparkSession, "check_relationships"), "orphans")
    rows.select(col).distinct().join(parents, col, "left_anti").write.parquet(path)
    orphans = child.sparkSession.read.parquet(path)
    return lookup_join(rows, orphans, [col], salt_by=columns).select(*columns)


def check_not_null_proportion(df: DataFrame, col: str, at_least: float) -> DataFrame:
    """One row with ``non_null_proportion`` when the share of non-null ``col`` is below
    ``at_least``; no row otherwise or when the table is empty."""
    share = df.agg(F.try_divide(F.count(col), F.count(F.lit(1))).cast("double").alias("non_null_proportion"))
    return share.filter(F.col("non_null_proportion") < F.lit(at_least))


def check_expression(df: DataFrame, expression: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where the SQL predicate ``expression`` is false; a null predicate passes."""
    bad = df.filter(~F.expr(expression))
    return bad.select(*keep) if keep else bad


def utc_midnight(as_of: dt.date) -> Column:
    """``as_of`` at 00:00 UTC as a zone-less timestamp, independent of any time zone setting."""
    return F.lit(f"{as_of.isoformat()} 00:00:00").cast("timestamp_ntz")


def _as_of_bound(df: DataFrame, col: str, as_of: dt.date) -> Column:
    kind = df.schema[col].dataType
    if isinstance(kind, T.TimestampNTZType):
        return utc_midnight(as_of)
    if isinstance(kind, T.TimestampType):
        epoch = int(dt.datetime.combine(as_of, dt.time(), dt.timezone.utc).timestamp())
        return F.timestamp_seconds(F.lit(epoch))
    return F.lit(as_of.isoformat()).cast("date")


def check_not_in_future(df: DataFrame, col: str, as_of: dt.date, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` is later than ``as_of`` (a timestamp is compared with
    ``as_of`` at 00:00); null passes."""
    return df.filter(F.col(col) > _as_of_bound(df, col, as_of)).select(*_keep(df, keep, col))


def reconcile_group_counts(summary: DataFrame, fact: DataFrame, key: str, count_col: str) -> DataFrame:
    """Keys where the summary's count differs from the fact's row count, or that only
    one side has.  A missing count reads as -1; null keys never match, so a
    null key shows once for each side that has it.  Columns: key,
    ``count_col`` and ``n_fact``."""
    return compare_group_counts(summary, fact.groupBy(key).agg(F.count(F.lit(1)).alias("n_fact")), key, count_col)


def compare_group_counts(summary: DataFrame, fact_counts: DataFrame, key: str, count_col: str) -> DataFrame:
    """``reconcile_group_counts`` for a fact already counted by ``key`` (key, n_fact)."""
    joined = summary.select(key, count_col).join(fact_counts, key, "full")
    differs = F.coalesce(F.col(count_col), F.lit(-1)) != F.coalesce(F.col("n_fact"), F.lit(-1))
    return joined.filter(differs).select(key, F.col(count_col).cast("long"), F.col("n_fact").cast("long"))


def reconcile_total(summary: DataFrame, fact: DataFrame, count_col: str) -> DataFrame:
    """One row (mart_total, fact_total) when the summary's sum of ``count_col``
    differs from the fact's row count; none when equal or the summary is empty."""
    return compare_total(summary, fact.select(F.lit(1).alias("n_fact")), count_col)


def compare_total(summary: DataFrame, fact_counts: DataFrame, count_col: str) -> DataFrame:
    """``reconcile_total`` for a fact already counted in groups (n_fact)."""
    # One aggregate over both inputs, each with its counts in a column of its own.
    both = summary.select(F.col(count_col).cast("long").alias("_m"), F.lit(None).cast("long").alias("_f")).unionByName(
        fact_counts.select(F.lit(None).cast("long").alias("_m"), F.col("n_fact").cast("long").alias("_f"))
    )
    totals = both.agg(F.sum("_m").alias("mart_total"), F.coalesce(F.sum("_f"), F.lit(0)).alias("fact_total"))
    return totals.filter(F.col("mart_total") != F.col("fact_total"))


def reconcile_key_coverage(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Keys present in only one of ``left`` and ``right``."""
    a = left.select(F.col(key).alias("_left_key"))
    b = right.select(F.col(key).alias("_right_key"))
    joined = a.join(b, a["_left_key"] == b["_right_key"], "full")
    only = joined.filter(F.col("_left_key").isNull() | F.col("_right_key").isNull())
    return only.select(F.coalesce("_left_key", "_right_key").alias(key))


def check_derived_column(df: DataFrame, col: str, expression: str, keep: Sequence[str] | None = None) -> DataFrame:
    """Rows where ``col`` differs from ``expression``; a null on either side passes."""
    bad = df.filter(F.col(col) != F.expr(expression))
    return bad.select(*keep) if keep else bad


def check_rating_diff(fact: DataFrame) -> DataFrame:
    """Games whose rating_diff is not player_rating - opponent_rating (nulls pass)."""
    bad = fact.filter(F.col("opponent_rating").isNotNull() & F.col("rating_diff").isNotNull())
    return check_derived_column(
        bad, "rating_diff", "player_rating - opponent_rating", ["game_key", "player_rating", "opponent_rating", "rating_diff"]
    )


def check_retention_bound(retention: DataFrame) -> DataFrame:
    """Retention cells with more active players than the cohort has."""
    return retention.filter(F.col("active_players") > F.col("cohort_size")).select(
        "cohort_month", "months_since_join", "active_players", "cohort_size"
    )


# ---------------------------------------------------------------------------
# Validation of landed rows, before modelling.

# Profile statuses the source sends.
PROFILE_STATUSES = ("premium", "basic", "staff", "mod", "closed", "closed:fair_play_violations")

# Result codes the source sends for one side of a game.
SIDE_RESULTS = (
    "win",
    "checkmated",
    "resigned",
    "timeout",
    "abandoned",
    "agreed",
    "repetition",
    "stalemate",
    "insufficient",
    "50move",
    "timevsinsufficient",
    "kingofthehill",
    "threecheck",
    "bughousepartnerlose",
    "lose",
)


def _broken_rules(df: DataFrame, rules: list[tuple[str, Column]], keep: Sequence[str]) -> DataFrame:
    """One row per input row and rule whose condition is true (null is not broken)."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    broken = F.filter(flags, lambda r: r.isNotNull())
    return df.select(*keep, F.explode(broken).alias("rule"))


def validate_landed_profiles(profiles: DataFrame, as_of: dt.date) -> DataFrame:
    """Rules broken by each landed profile row: (player_key, fetched_at, rule)."""
    joined = epoch_to_utc(F.col("joined"))
    last = epoch_to_utc(F.col("last_online"))
    midnight = utc_midnight(as_of)
    username = F.col("username")
    rules = [
        ("null_joined", F.col("joined").isNull()),
        ("joined_in_future", joined > midnight),
        ("last_online_before_joined", last < joined),
        ("username_not_normal", username != normalize_username(username)),
        ("empty_title", F.col("title") == ""),
        ("unknown_status", F.col("status").isNull() | ~F.col("status").isin(*PROFILE_STATUSES)),
    ]
    return _broken_rules(profiles, rules, ["player_key", "fetched_at"])


def validate_landed_archives(games: DataFrame, as_of: dt.date, min_rating: int = 100, max_rating: int = 3600) -> DataFrame:
    """Rules broken by each landed archive row: (game_id, player_key, fetched_at, rule)."""
    end = epoch_to_utc(F.col("end_time"))
    midnight = utc_midnight(as_of)

    def bad_rating(side: str) -> Column:
        r = F.col(f"{side}.rating")
        return r.isNull() | (r < min_rating) | (r > max_rating)

    def bad_result(side: str) -> Column:
        r = F.col(f"{side}.result")
        return r.isNull() | ~r.isin(*SIDE_RESULTS)

    rules = [
        ("null_end_time", F.col("end_time").isNull()),
        ("end_in_future", end > midnight),
        ("month_mismatch", F.col("archive_month") != month_start(end)),
        ("null_time_class", F.col("time_class").isNull()),
        ("rating_out_of_range", bad_rating("white") | bad_rating("black")),
        ("unknown_result", bad_result("white") | bad_result("black")),
    ]
    return _broken_rules(games, rules, ["game_id", "player_key", "fetched_at"])


def archive_completeness(index: DataFrame, games: DataFrame) -> DataFrame:
    """(player, month) archive cells in only one of the listing and the landed games.

    side is 'listed_only' (listed, never landed: the work a resumed ingest
    still has to fetch) or 'landed_only'.  Each side is reduced to distinct
    cells map-side before the full outer join.
    """
    keys = ["player_key", "archive_month"]
    listed = index.select(*keys).distinct().withColumn("_listed", F.lit(True))
    landed = games.select(*keys).distinct().withColumn("_landed", F.lit(True))
    joined = listed.join(landed, keys, "full")
    side = F.when(F.col("_landed").isNull(), F.lit("listed_only")).when(F.col("_listed").isNull(), F.lit("landed_only"))
    return joined.select(*keys, side.alias("side")).filter(F.col("side").isNotNull())


# ---------------------------------------------------------------------------
# Suites: many checks, run together.


@dataclass(frozen=True)
class Check:
    """One check of a suite: ``kind`` applied to ``columns`` of ``table``.

    Kinds: not_null, unique, unique_combination, accepted_values,
    accepted_range, relationships, not_null_proportion, expression,
    not_in_future; a named row check given by ``violation``, a SQL predicate
    that is true for offending rows; or a named table-level check given by
    ``custom``, a function of the dict of tables and of the row counts (column,
    n_fact) that it asks for in ``counted`` as (table, column), to its violations.
    """

    table: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple = ()
    min_value: object = None
    max_value: object = None
    expression: str | None = None
    at_least: float | None = None
    parent: tuple[str, str] | None = None
    violation: str | None = None
    custom: object = field(default=None, compare=False)
    counted: tuple[str, str] | None = None

    @property
    def name(self) -> str:
        if self.custom is not None or self.violation is not None:
            return self.kind
        return f"{self.kind}:{','.join(self.columns)}"


# Kinds that are a count over one table and fold into its single aggregate.
_FUSED = {"not_null", "accepted_values", "accepted_range", "not_null_proportion", "expression", "not_in_future"}


def _fused_failures(check: Check, df: DataFrame, as_of: dt.date) -> Column:
    """Failure count of a fusable check as an aggregate over its table.

    Equals the number of rows the standalone check returns: distinct
    offending values for accepted_values, 0 or 1 for not_null_proportion.
    """
    col = F.col(check.columns[0]) if check.columns else None
    if check.violation is not None:
        return F.count_if(F.expr(check.violation))
    if check.kind == "not_null":
        return F.count_if(col.isNull())
    if check.kind == "accepted_range":
        return F.count_if(_outside(col, check.min_value, check.max_value))
    if check.kind == "accepted_values":
        return F.count_distinct(F.when(col.isNotNull() & ~col.isin(*check.values), col))
    if check.kind == "not_null_proportion":
        share = F.try_divide(F.count(col), F.count(F.lit(1)))
        return F.when(share < F.lit(check.at_least), F.lit(1)).otherwise(F.lit(0))
    if check.kind == "expression":
        return F.count_if(~F.expr(check.expression))
    if check.kind == "not_in_future":
        return F.count_if(col > _as_of_bound(df, check.columns[0], as_of))
    raise ValueError(check.kind)


def _counted_column(check: Check) -> tuple[str, str] | None:
    """The table and column whose row counts per value decide the check, if any."""
    return (check.table, check.columns[0]) if check.kind == "relationships" else check.counted


class _Reduced:
    """Tables reduced in one scan each: row counts per value of some columns, and
    the results of all count checks."""

    def __init__(self, tables: dict[str, DataFrame], checks: Sequence[Check], as_of: dt.date):
        self.columns: dict[str, list[str]] = {}
        for table, column in filter(None, map(_counted_column, checks)):
            if column not in self.columns.setdefault(table, []):
                self.columns[table].append(column)
        for check in checks:  # these count distinct values, which the row counts also give
            if check.kind == "accepted_values" and check.table in self.columns and check.columns[0] not in self.columns[check.table]:
                self.columns[check.table].append(check.columns[0])
        self.tables = {}
        for table, columns in self.columns.items():
            df = tables[table]
            counts = [
                _fused_failures(c, df, as_of).cast("long").alias(f"_c{i}") for i, c in enumerate(checks) if c.table == table and self.fuses(c)
            ]
            sets = df.groupingSets([*([c] for c in columns), []], *columns)
            path = os.path.join(new_run_folder(df.sparkSession, "run_checks"), table)
            sets.agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n_fact"), *counts).write.parquet(path)
            self.tables[table] = df.sparkSession.read.parquet(path)

    def fuses(self, check: Check) -> bool:
        """True for checks that are a plain count in their table's aggregate."""
        if check.kind == "accepted_values" and check.table in self.columns:
            return False
        return check.violation is not None or (check.custom is None and check.kind in _FUSED)

    def counts(self, table: str, column: str) -> DataFrame:
        """(column, n_fact) for each value of the column, null included."""
        columns = self.columns[table]
        # The grouping id has a bit for every column, the first one highest, that is not grouped by.
        own = (1 << len(columns)) - 1 - (1 << (len(columns) - 1 - columns.index(column)))
        return self.tables[table].filter(F.col("_set") == own).select(column, "n_fact")

    def totals(self, table: str) -> DataFrame | None:
        """The row with the results of the table's count checks, if it was reduced."""
        if table not in self.tables:
            return None
        return self.tables[table].filter(F.col("_set") == (1 << len(self.columns[table])) - 1)


def _standalone_failures(check: Check, tables: dict[str, DataFrame], reduced: _Reduced) -> DataFrame:
    """One-row DataFrame (failures) for a check that is not a plain count."""
    df = tables[check.table]
    if check.kind == "unique":
        bad = check_unique(df, check.columns[0])
    elif check.kind == "unique_combination":
        bad = check_unique_combination(df, check.columns)
    elif check.kind == "relationships":
        col = check.columns[0]
        parent, field_ = check.parent
        per_key = reduced.counts(check.table, col).filter(F.col(col).isNotNull())
        orphans = per_key.join(_parent_keys(tables[parent], field_, col), col, "left_anti")
        return orphans.agg(F.coalesce(F.sum("n_fact"), F.lit(0)).cast("long").alias("failures"))
    elif check.kind == "accepted_values":
        col = F.col(check.columns[0])
        bad = reduced.counts(check.table, check.columns[0]).filter(col.isNotNull() & ~col.isin(*check.values))
    elif check.custom is not None:
        bad = check.custom(tables, reduced.counts(*check.counted) if check.counted else None)
    else:
        raise ValueError(check.kind)
    return bad.agg(F.count(F.lit(1)).cast("long").alias("failures"))


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check], as_of: dt.date) -> DataFrame:
    """Run a suite; one row per check: table_name, check_name, failures, status.

    Rows come in suite order.  Count checks over the same table share one
    aggregate.  For tables with relationships or reconciliations it also gives
    the row counts that decide those, and is written to a new run folder, so such
    a table is scanned once for everything but uniqueness.
    """
    reduced = _Reduced(tables, checks, as_of)
    parts: list[DataFrame] = []
    by_table: dict[str, list[tuple[int, Check]]] = {}
    for i, check in enumerate(checks):
        if reduced.fuses(check):
            by_table.setdefault(check.table, []).append((i, check))
        else:
            one = _standalone_failures(check, tables, reduced)
            parts.append(
                one.select(
                    F.lit(i).alias("_ordinal"),
                    F.lit(check.table).alias("table_name"),
                    F.lit(check.name).alias("check_name"),
                    F.col("failures").cast("long").alias("failures"),
                )
            )
    for table, members in by_table.items():
        df = tables[table]
        agg = reduced.totals(table)
        if agg is None:
            agg = df.agg(*[_fused_failures(c, df, as_of).cast("long").alias(f"_c{i}") for i, c in members])
        entries = ", ".join(f"{i}, '{table}', '{c.name}', _c{i}" for i, c in members)
        parts.append(
            agg.selectExpr(f"stack({len(members)}, {entries}) as (_ordinal, table_name, check_name, failures)")
        )
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    status = F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail"))
    return report.orderBy("_ordinal").select("table_name", "check_name", "failures", status.alias("status"))
