"""Metric and serving queries over the marts: the chart builder's two query
shapes, the dashboard's six datasets, the notebook's views and the chatbot's
demo questions.

Every ordered, limited result is a top-k (``orderBy`` then ``limit``), which
Spark runs as a distributed take-ordered; no query sorts a whole table into
one task.  Windows appear only over results already reduced to a handful of
rows (one per segment or month offset).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows a chart query returns at most.
ROW_LIMIT = 5000


@dataclass(frozen=True)
class Metric:
    """A labelled aggregate: SUM, AVG or COUNT of a column ('*' counts rows)."""

    label: str
    aggregate: str
    column: str

    def to_column(self) -> Column:
        agg = self.aggregate.upper()
        if agg == "COUNT":
            expr = F.count(F.lit(1)) if self.column == "*" else F.count(self.column)
        elif agg == "SUM":
            expr = F.sum(self.column)
        elif agg == "AVG":
            expr = F.avg(self.column)
        else:
            raise ValueError(f"unsupported aggregate {self.aggregate}")
        return expr.alias(self.label)


def metric_query(
    df: DataFrame,
    metrics: Sequence[Metric],
    x: str | None = None,
    group_by: Sequence[str] = (),
    row_limit: int = ROW_LIMIT,
) -> DataFrame:
    """Labelled metrics as a grand total, by dimensions, or along an x axis.

    With ``x`` the result is grouped by x and the series columns in
    ``group_by``; otherwise by ``group_by`` alone (a grand total when empty).
    Rows are ordered by the grouping columns ascending, nulls last, and the
    first ``row_limit`` are kept.  There is no time bucketing of x.
    """
    keys = ([x] if x else []) + list(group_by)
    aggs = [m.to_column() for m in metrics]
    if not keys:
        return df.agg(*aggs)
    grouped = df.groupBy(*keys).agg(*aggs)
    return grouped.orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(row_limit)


def raw_query(df: DataFrame, columns: Sequence[str], row_limit: int = ROW_LIMIT) -> DataFrame:
    """Chosen columns, unaggregated, ordered by them ascending (nulls last), limited."""
    return df.select(*columns).orderBy(*[F.col(c).asc_nulls_last() for c in columns]).limit(row_limit)


def total_games(daily: DataFrame) -> DataFrame:
    """Headline figure: total games in the daily mart (null when it is empty)."""
    return metric_query(daily, [Metric("games", "SUM", "games_played")]).select(F.col("games").cast("long"))


def avg_retention_curve(retention: DataFrame) -> DataFrame:
    """Unweighted mean of the rounded retention rates per month offset.

    Rates are summed as whole thousandths and divided once, so the mean does
    not depend on the order rows are added in.
    """
    thousandths = F.round(F.col("retention_rate") * 1000).cast("long")
    agg = retention.groupBy("months_since_join").agg(
        F.sum(thousandths).alias("_sum"), F.count("retention_rate").alias("_n")
    )
    avg = (F.col("_sum").cast("double") / (F.col("_n") * 1000).cast("double")).alias("avg_retention")
    return agg.select(F.col("months_since_join").cast("int"), avg).orderBy(
        F.col("months_since_join").asc_nulls_last()
    )


def games_per_day(daily: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Games per date, ascending with the null date last, first ``row_limit`` dates."""
    out = metric_query(daily, [Metric("games", "SUM", "games_played")], x="game_date", row_limit=row_limit)
    return out.select("game_date", F.col("games").cast("long"))


def players_by_recency(segments: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Players (non-null keys) per recency segment, ordered by segment."""
    out = metric_query(
        segments, [Metric("players", "COUNT", "player_key")], group_by=["recency_segment"], row_limit=row_limit
    )
    return out.select("recency_segment", F.col("players").cast("long"))


def month6_retention_by_cohort(funnel: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """Mean share active in months 1-6 per cohort, ascending with a null cohort last."""
    return metric_query(
        funnel, [Metric("pct_month6", "AVG", "pct_retained_month6")], x="cohort_month", row_limit=row_limit
    )


# The time-class mart's columns, as the dashboard table shows them.
TIME_CONTROL_COLUMNS = ("time_class", "rules", "games", "win_rate", "avg_player_rating")


def time_control_table(performance: DataFrame, row_limit: int = ROW_LIMIT) -> DataFrame:
    """The time-class mart's five columns, ordered by them, limited."""
    return raw_query(performance, TIME_CONTROL_COLUMNS, row_limit)


def segment_sizes(segments: DataFrame) -> DataFrame:
    """Players per recency segment, largest first."""
    counts = segments.groupBy("recency_segment").agg(F.count(F.lit(1)).alias("players"))
    return counts.orderBy(F.desc("players"), F.col("recency_segment").asc_nulls_last())


def time_controls_by_volume(performance: DataFrame) -> DataFrame:
    """Time-class mart rows by games, largest first."""
    return performance.select(*TIME_CONTROL_COLUMNS).orderBy(
        F.desc("games"), F.col("time_class").asc_nulls_last(), F.col("rules").asc_nulls_last()
    )


def largest_segment(segments: DataFrame) -> DataFrame:
    """The recency segment(s) with the most players; ties give several rows."""
    counts = segments.groupBy("recency_segment").agg(F.count(F.lit(1)).alias("players"))
    top = counts.agg(F.max("players").alias("_top"))
    return counts.join(top, counts["players"] == top["_top"], "inner").select("recency_segment", "players")


def retention_change(retention: DataFrame, start: int = 1, end: int = 6) -> DataFrame:
    """How the average retention curve moves from offset ``start`` to ``end``.

    change_from_previous is the difference from the previous present offset
    (null first); change_from_start the difference from the first row.  The
    window runs over at most end - start + 1 rows.
    """
    curve = avg_retention_curve(retention).filter(F.col("months_since_join").between(start, end))
    w = Window.orderBy("months_since_join")
    first = F.first("avg_retention").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return curve.select(
        "months_since_join",
        "avg_retention",
        (F.col("avg_retention") - F.lag("avg_retention").over(w)).alias("change_from_previous"),
        (F.col("avg_retention") - first).alias("change_from_start"),
    ).orderBy("months_since_join")


def best_time_control(performance: DataFrame, min_games: int = 50) -> DataFrame:
    """Time controls with the highest win rate among those with at least
    ``min_games`` games and a win rate; ties give several rows."""
    eligible = performance.filter((F.col("games") >= min_games) & F.col("win_rate").isNotNull())
    top = eligible.agg(F.max("win_rate").alias("_top"))
    return eligible.join(top, eligible["win_rate"] == top["_top"], "inner").select(
        "time_class", "rules", "games", "win_rate"
    )


def dashboard_datasets(marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six chart datasets of the dashboard, from the marts."""
    return {
        "total_games": total_games(marts["mart_daily_games"]),
        "avg_retention_curve": avg_retention_curve(marts["mart_retention"]),
        "games_per_day": games_per_day(marts["mart_daily_games"]),
        "players_by_recency": players_by_recency(marts["mart_player_segments"]),
        "month6_retention_by_cohort": month6_retention_by_cohort(marts["mart_growth_funnel"]),
        "time_control_table": time_control_table(marts["mart_time_class_performance"]),
    }


def notebook_mart_analytics(marts: dict[str, DataFrame]) -> DataFrame:
    """The notebook's three views as one long table.

    Columns: analysis, position (order within the analysis), item, metric and
    value.  The views are the first twelve offsets of the retention curve,
    segment sizes largest first, and time controls by volume.
    """
    curve = avg_retention_curve(marts["mart_retention"]).limit(12)
    c = curve.select(
        F.lit("retention_curve").alias("analysis"),
        F.col("months_since_join").cast("long").alias("position"),
        F.col("months_since_join").cast("string").alias("item"),
        F.lit("avg_retention").alias("metric"),
        F.col("avg_retention").alias("value"),
    )
    seg_order = Window.orderBy(F.desc("players"), F.col("recency_segment").asc_nulls_last())
    s = segment_sizes(marts["mart_player_segments"]).select(
        F.lit("segment_sizes").alias("analysis"),
        F.row_number().over(seg_order).cast("long").alias("position"),
        F.col("recency_segment").alias("item"),
        F.lit("players").alias("metric"),
        F.col("players").cast("double").alias("value"),
    )
    tc_order = Window.orderBy(F.desc("games"), F.col("time_class").asc_nulls_last(), F.col("rules").asc_nulls_last())
    tc = time_controls_by_volume(marts["mart_time_class_performance"]).withColumn(
        "position", F.row_number().over(tc_order).cast("long")
    )
    t = tc.select(
        F.lit("time_controls_by_volume").alias("analysis"),
        "position",
        F.concat_ws("/", "time_class", "rules").alias("item"),
        F.explode(
            F.array(
                F.struct(F.lit("games").alias("metric"), F.col("games").cast("double").alias("value")),
                F.struct(F.lit("win_rate").alias("metric"), F.col("win_rate").alias("value")),
                F.struct(F.lit("avg_player_rating").alias("metric"), F.col("avg_player_rating").cast("double").alias("value")),
            )
        ).alias("_m"),
    ).select("analysis", "position", "item", "_m.metric", "_m.value")
    return c.unionByName(s).unionByName(t)


# The chatbot's three demo questions.
DEMO_QUESTIONS = (
    "Which recency segment has the most players?",
    "How does average retention change from month 1 to month 6?",
    "Which time control has the highest win rate among those with at least 50 games?",
)


def chatbot_demo_answers(marts: dict[str, DataFrame]) -> DataFrame:
    """English answers to the three demo questions: (question, answer).

    Each answer is composed in Spark from the matching query's few result
    rows; ties are named together.
    """
    seg = largest_segment(marts["mart_player_segments"]).agg(
        F.array_join(F.array_sort(F.collect_list("recency_segment")), " and ").alias("names"),
        F.max("players").alias("players"),
        F.count(F.lit(1)).alias("n"),
    )
    a1 = seg.select(
        F.lit(DEMO_QUESTIONS[0]).alias("question"),
        F.when(F.col("n") == 0, F.lit("There are no players in the segments mart."))
        .when(F.col("n") == 1, F.format_string("The %s segment has the most players: %d.", "names", "players"))
        .otherwise(F.format_string("The %s segments tie for the most players: %d each.", "names", "players"))
        .alias("answer"),
    )
    change = retention_change(marts["mart_retention"]).agg(
        F.min_by("avg_retention", "months_since_join").alias("first"),
        F.max_by("avg_retention", "months_since_join").alias("last"),
        F.min("months_since_join").alias("m0"),
        F.max("months_since_join").alias("m1"),
    )
    a2 = change.select(
        F.lit(DEMO_QUESTIONS[1]).alias("question"),
        F.when(F.col("m0").isNull(), F.lit("No cohort has retention data for months 1 to 6."))
        .otherwise(
            F.format_string(
                "Average retention moves from %.3f in month %d to %.3f in month %d, a change of %+.3f.",
                "first",
                "m0",
                "last",
                "m1",
                F.col("last") - F.col("first"),
            )
        )
        .alias("answer"),
    )
    best = best_time_control(marts["mart_time_class_performance"]).agg(
        F.array_join(F.array_sort(F.collect_list(F.format_string("%s (%s)", "time_class", "rules"))), " and ").alias(
            "names"
        ),
        F.max("win_rate").alias("win_rate"),
        F.sum("games").alias("games"),
        F.count(F.lit(1)).alias("n"),
    )
    a3 = best.select(
        F.lit(DEMO_QUESTIONS[2]).alias("question"),
        F.when(F.col("n") == 0, F.lit("No time control has at least 50 games."))
        .otherwise(
            F.format_string("%s has the highest win rate, %.3f, over %d games.", "names", "win_rate", "games")
        )
        .alias("answer"),
    )
    return a1.unionByName(a2).unionByName(a3)
