"""Command line: run a job with ``spark-submit -m lakeflowkit`` or ``python -m lakeflowkit``.

Examples::

    python -m lakeflowkit word-count /landing/text
    python -m lakeflowkit word-search /landing/text --term select
    python -m lakeflowkit median --tables /data/tables
    python -m lakeflowkit triangles --tables /data/tables --out /out/triangle_types
    python -m lakeflowkit load-api --tables /data/tables --database people
    python -m lakeflowkit ingest-feeds --tables /data/tables --zones hdfs:///lake/insurance

Results are printed (small ones) or written as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeflowkit")
    sub = p.add_subparsers(dest="job", required=True)
    wc = sub.add_parser("word-count", help="count tokens of text files; print the total")
    wc.add_argument("path")
    wc.add_argument("--out")
    ws = sub.add_parser("word-search", help="count lines of text files containing a term")
    ws.add_argument("path")
    ws.add_argument("--term", default="select")
    md = sub.add_parser("median", help="exact median of employee ages")
    md.add_argument("--tables", required=True)
    tr = sub.add_parser("triangles", help="label every side triple")
    tr.add_argument("--tables", required=True)
    tr.add_argument("--out", required=True)
    la = sub.add_parser("load-api", help="load API responses into <database>.user_data")
    la.add_argument("--tables", required=True)
    la.add_argument("--database", required=True)
    la.add_argument("--location")
    la.add_argument("--nested", action="store_true", help="bodies use the nested layout")
    fa = sub.add_parser("fetch-api", help="GET all API requests and load the answers")
    fa.add_argument("--tables", required=True)
    fa.add_argument("--database", required=True)
    fa.add_argument("--location")
    pf = sub.add_parser("pull-feeds", help="pull all feed files and ingest them")
    pf.add_argument("--tables", required=True)
    pf.add_argument("--landing", required=True, help="a new folder for the pulled files")
    pf.add_argument("--zones", required=True)
    fi = sub.add_parser("ingest-feeds", help="validate, quarantine, archive and publish feeds")
    fi.add_argument("--tables", required=True)
    fi.add_argument("--zones", required=True)
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"lakeflowkit {args.job}").getOrCreate()
    if args.job == "word-count":
        from lakeflowkit.plans import text

        res = text.word_count_files(spark, args.path)
        if args.out:
            res.counts.write.mode("overwrite").parquet(args.out)
        print(f"total words in {args.path}: {res.report()}")
    elif args.job == "word-search":
        from lakeflowkit.plans import text

        row = text.word_search_files(spark, args.path, args.term).first()
        print(f"{row.term!r}: {row.matching_lines} matching lines (found={row.found})")
    elif args.job == "median":
        from lakeflowkit.plans import stats

        print(f"median age: {stats.age_median_job(spark, args.tables).first().median}")
    elif args.job == "triangles":
        from lakeflowkit.plans import stats

        stats.triangle_type_job(spark, args.tables).write.mode("overwrite").parquet(args.out)
    elif args.job == "load-api":
        from lakeflowkit.plans import api

        res = api.load_api(spark, api.api_requests(spark, args.tables),
                           api.api_responses(spark, args.tables), args.database,
                           nested=args.nested, location=args.location)
        res.preview(spark).show(truncate=False)
        print(f"errors recorded in {res.errors_table}")
    elif args.job == "fetch-api":
        from lakeflowkit.plans import api

        res = api.fetch_and_load(spark, api.api_requests(spark, args.tables), args.database,
                                 location=args.location)
        res.preview(spark).show(truncate=False)
    elif args.job == "pull-feeds":
        from lakeflowkit.plans import feeds
        from lakeflowkit.sources.zones import Zones

        feeds.pull_and_ingest(spark, feeds.feed_runs(spark, args.tables), args.landing,
                              Zones.under(args.zones)).groupBy("status").count().show()
    elif args.job == "ingest-feeds":
        from lakeflowkit.plans import feeds
        from lakeflowkit.sources.zones import Zones

        try:
            res = feeds.ingest_feeds(spark, feeds.feed_runs(spark, args.tables),
                                     feeds.feed_lines(spark, args.tables),
                                     Zones.under(args.zones))
        except feeds.PublishFailed as e:
            print(f"publishing failed: {e}", file=sys.stderr)
            return 3
        res.audit.groupBy("status").count().show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
