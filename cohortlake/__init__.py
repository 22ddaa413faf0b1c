"""cohortlake: player and product analytics for an online chess platform on Spark.

The library turns landed profile and game-archive records into a star schema
(dates, players, time classes, games, monthly activity), derives cohort
retention, a growth funnel, player segments and daily, time-class and
rating-trend rollups, checks the results with data-quality and
reconciliation rules before publishing them, and answers dashboard-style
metric queries.  Every operator is a DataFrame-to-DataFrame function built
from Spark's own expressions, so Catalyst plans and distributes the work.

Packages:

- ``cohortlake.functions``  column expressions (exact rounding, epoch times,
  month arithmetic, result buckets).
- ``cohortlake.operators``  DataFrame operators: deduplication, size-checked
  joins with skew salting, distributed NTILE, star builders, marts, checks
  and metric queries.
- ``cohortlake.sources``    landed-file readers, processed tables, CSV export,
  the warehouse folder, versioned tables and the publish log.
- ``cohortlake.plans``      whole jobs: ingest, star build, mart build,
  quality report, gated publish, full refresh, and one job function per
  query taking ``(spark, source_dir)``.
- ``cohortlake.streaming``  Structured Streaming jobs that keep the processed
  tables and marts current as landed files arrive.
"""

__version__ = "0.1.0"
