"""The whole chain, step by step: ingest, star, export, load, marts, checks,
publish.

Each step is a function over DataFrames and folders.  ``full_refresh`` runs
them as one restartable job: every finished step is recorded in the run
folder's commit log with its result, so a rerun after a stop skips what is
done and ends with the same result and the same published tables as an
uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortlake import schemas
from cohortlake.operators import metrics
from cohortlake.plans.quality import SUITE_TABLES, quality_report
from cohortlake.plans.workspace import DEFAULT_AS_OF, MART_NAMES, Workspace
from cohortlake.sources import publish as pub
from cohortlake.sources import warehouse as wh
from cohortlake.sources.commits import CommitLog
from cohortlake.sources.tables import read_table, write_table

_COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])

# Tables that the ingest writes, with their schemas where declared.
INGESTED = {
    "processed_profiles": schemas.PROCESSED_PROFILES,
    "processed_games": schemas.PROCESSED_GAMES,
    "landed_time_classes": None,
}

# Staging view of each star table.
STAGING_VIEWS = {
    "stg_players": "dim_players",
    "stg_games": "fact_games",
    "stg_monthly_activity": "fact_player_monthly_activity",
    "stg_time_class": "dim_time_class",
    "stg_date": "dim_date",
}


def _counts(spark: SparkSession, counts: dict[str, int], schema: T.StructType = _COUNTS) -> DataFrame:
    return spark.createDataFrame(list(counts.items()), schema)


def ingest(
    spark: SparkSession, source_dir: str, processed_root: str, durable: bool = True, resume: bool = True
) -> dict[str, DataFrame]:
    """Process the landed profiles and archive games; writes both processed tables
    and the time classes that have landed.

    With ``durable``, each finished table is recorded so an interrupted ingest
    resumes; with ``resume`` false, tables recorded earlier are rebuilt."""
    ws = Workspace(spark, source_dir, processed_root, durable=durable, resume=resume)
    return {name: ws.table(name) for name in INGESTED}


def build_star_schema(
    spark: SparkSession, processed: dict[str, DataFrame], star_root: str, resume: bool = False
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Build and write the five star tables (fully replaced) and the quarantine of
    games that could not be placed.  Returns the written tables and their row counts.

    With ``resume``, tables an interrupted earlier run already wrote are kept."""
    ws = Workspace(spark, None, star_root, inputs=processed, resume=resume, durable=resume)
    tables = ws.star()
    ws.table("quarantined_games")
    return tables, {name: df.count() for name, df in tables.items()}


def load_star(spark: SparkSession, csv_root: str, warehouse_root: str, force: bool = False) -> tuple[bool, int]:
    """Guarded load of the exported star into the warehouse."""
    return wh.guarded_load(spark, csv_root, warehouse_root, tuple(schemas.STAR), force)


def stage_views(spark: SparkSession, warehouse_root: str) -> dict[str, DataFrame]:
    """Staging views over the loaded star: the star columns, unchanged."""
    views = {}
    for view, table in STAGING_VIEWS.items():
        df = schemas.conform(wh.scan_warehouse(spark, table, warehouse_root), schemas.STAR[table])
        df.createOrReplaceTempView(view)
        views[view] = spark.table(view)
    return views


def conformed_star_copies(
    spark: SparkSession, warehouse_root: str, marts_root: str
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Stage the loaded star and store the five conformed copies in the marts layer."""
    views = stage_views(spark, warehouse_root)
    by_table = {table: views[view] for view, table in STAGING_VIEWS.items()}
    copies, counts = {}, {}
    for copy, table in schemas.CONFORMED.items():
        write_table(by_table[table], marts_root, copy)
        copies[copy] = read_table(spark, marts_root, copy, schemas.STAR[table])
        counts[copy] = copies[copy].count()
    return copies, counts


def build_marts(
    spark: SparkSession, warehouse_root: str, marts_root: str, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Rebuild the curated layer: staging views, five copies, six marts; all fully rebuilt."""
    copies, counts = conformed_star_copies(spark, warehouse_root, marts_root)
    star = {table: copies[copy] for copy, table in schemas.CONFORMED.items()}
    ws = Workspace(spark, None, marts_root, as_of, inputs=star, durable=False)
    tables = dict(copies)
    for name in MART_NAMES:
        tables[name] = ws.table(name)
        counts[name] = tables[name].count()
    return tables, counts


def publish_if_clean(
    spark: SparkSession,
    written: dict[str, DataFrame],
    publish_root: str,
    version: str,
    as_of: dt.date = DEFAULT_AS_OF,
    checks=None,
) -> tuple[bool, int]:
    """Check tables already written in ``version`` and publish the version only
    when every check passes.  The report is stored beside the tables.
    Returns (published, failed checks)."""
    report = quality_report(written, as_of, checks)
    write_table(report, pub.version_path(publish_root, version), "quality_report")
    stored = read_table(spark, pub.version_path(publish_root, version), "quality_report")
    failed = stored.filter("status = 'fail'").count()
    if failed == 0:
        pub.publish(spark, publish_root, version)
        pub.expose_as_views(written)
    return failed == 0, failed


def gated_publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    publish_root: str,
    as_of: dt.date = DEFAULT_AS_OF,
    checks=None,
) -> tuple[bool, int, str]:
    """Write the tables as a new version, check that version, and publish it only
    when every check passes.  Returns (published, failed checks, version).

    ``checks`` defaults to the fifty-check suite over the eleven curated tables.
    A failed gate leaves the previously published version in place."""
    version = pub.new_version()
    names = SUITE_TABLES if checks is None else sorted({c.table for c in checks} | set(tables))
    written = pub.write_version({n: tables[n] for n in names}, publish_root, version)
    published, failed = publish_if_clean(spark, written, publish_root, version, as_of, checks)
    return published, failed, version


def build_and_publish(
    spark: SparkSession, warehouse_root: str, publish_root: str, as_of: dt.date = DEFAULT_AS_OF
) -> tuple[bool, int, str]:
    """Build the curated layer straight into a new version folder, check it and
    publish it if clean; nothing is written twice."""
    version = pub.new_version()
    tables, _ = build_marts(spark, warehouse_root, pub.version_path(publish_root, version), as_of)
    published, failed = publish_if_clean(spark, tables, publish_root, version, as_of)
    return published, failed, version


def refresh_dashboard(spark: SparkSession, marts: dict[str, DataFrame], out_root: str) -> dict[str, int]:
    """Write the six dashboard datasets from the marts; returns rows per dataset."""
    counts = {}
    for name, df in metrics.dashboard_datasets(marts).items():
        write_table(df, out_root, name)
        counts[name] = read_table(spark, out_root, name).count()
    return counts


def published_marts(spark: SparkSession, publish_root: str) -> dict[str, DataFrame]:
    """The six marts of the version readers see, for the dashboard, notebook and
    chatbot functions; raises when no version ever passed the gate."""
    marts = pub.published_tables(spark, publish_root, MART_NAMES)
    if marts is None:
        raise LookupError(f"nothing was published under {publish_root}")
    return marts


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    root: str,
    force_ingest: bool = False,
    force_reload: bool = False,
    as_of: dt.date = DEFAULT_AS_OF,
) -> dict:
    """Run the whole chain under ``root``; rerunning on the same ``root`` resumes.

    The processed pull is reused when already written, unless ``force_ingest``;
    the warehouse load is guarded unless ``force_reload``.  Returns published,
    failed_checks and fact_games.
    """
    log = CommitLog(spark, root)
    done = log.done()
    processed_root = os.path.join(root, "processed")

    if force_ingest or "ingest" not in done:
        processed = ingest(spark, source_dir, processed_root, resume=not force_ingest)
        log.record("ingest")
    else:
        processed = {name: read_table(spark, processed_root, name, schema) for name, schema in INGESTED.items()}

    star_root, csv_root = os.path.join(root, "star"), os.path.join(root, "export")
    if "export" not in done or force_ingest:
        star, _ = build_star_schema(spark, processed, star_root, resume=not force_ingest)
        wh.export_star_csv(star, csv_root)
        log.record("export")

    if "load" not in done or force_reload or force_ingest:
        loaded, fact_games = load_star(spark, csv_root, os.path.join(root, "warehouse"), force_reload)
        log.record("load", json.dumps({"fact_games": fact_games}))
    else:
        fact_games = json.loads(done["load"])["fact_games"]

    result = json.loads(done.get("publish", "{}"))
    if force_ingest or force_reload or result.get("as_of") != as_of.isoformat():
        published, failed, version = build_and_publish(
            spark, os.path.join(root, "warehouse"), os.path.join(root, "published"), as_of
        )
        result = {"published": published, "failed_checks": failed, "version": version, "as_of": as_of.isoformat()}
        log.record("publish", json.dumps(result))
    return {"published": result["published"], "failed_checks": result["failed_checks"], "fact_games": fact_games}
