"""Command line: run one job, or the whole chain, on a folder of landed tables.

    spark-submit --py-files cohortlake.zip cohortlake/__main__.py full_refresh \
        --source hdfs:///pull/2025-01-15 --root hdfs:///lake/runs/2025-01-15 --as-of 2025-01-15
    python -m cohortlake cohort_retention --source /data/pull --output /data/out/retention

``full_refresh`` resumes when given the same ``--root`` again.  Any other
name is a job of ``cohortlake.plans.jobs``; its result is written as Parquet
to ``--output`` when given, otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json

from pyspark.sql import SparkSession

from cohortlake.plans import jobs, pipeline
from cohortlake.session import apply_job_conf


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortlake", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="full_refresh, or a job name such as cohort_retention")
    parser.add_argument("--source", required=True, help="folder with the landed tables")
    parser.add_argument("--root", help="run folder for full_refresh")
    parser.add_argument("--output", help="write the job's result here as Parquet")
    parser.add_argument("--as-of", type=dt.date.fromisoformat, default=None, help="run date for full_refresh, YYYY-MM-DD")
    parser.add_argument("--force-ingest", action="store_true")
    parser.add_argument("--force-reload", action="store_true")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"cohortlake-{args.job}").getOrCreate()
    apply_job_conf(spark)
    if args.job == "full_refresh":
        if not args.root:
            parser.error("full_refresh needs --root")
        kwargs = {"as_of": args.as_of} if args.as_of else {}
        result = pipeline.full_refresh(
            spark, args.source, args.root, force_ingest=args.force_ingest, force_reload=args.force_reload, **kwargs
        )
        print(json.dumps(result))
        return
    job = getattr(jobs, args.job, None)
    if job is None or args.job.startswith("_") or not callable(job):
        parser.error(f"unknown job {args.job}")
    result = job(spark, args.source)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
