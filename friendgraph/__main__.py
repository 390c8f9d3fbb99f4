"""Command line: run a job or write a query's result.

    python -m friendgraph query mutual_friends_adjacent_pairs --tables DIR --out DIR
    python -m friendgraph job load-adjacency --tables DIR --out DIR [--strict]

``query NAME`` writes the named query's result as a Parquet table under
``--out``; ``job NAME`` runs one of the writing jobs. The session is the active one
(from ``spark-submit`` when called from a submitted script), or a local
one when run with plain Python.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from friendgraph.catalog import QUERIES
from friendgraph.plans import inputs, jobs, reports
from friendgraph.sources.sinks import write_table
from friendgraph.streaming import hourly, ingest, requests, upsert

JOBS = {
    "load-adjacency": lambda spark, a: jobs.load_adjacency_job(spark, a.tables, a.out, strict=a.strict),
    "load-profiles": lambda spark, a: jobs.load_profiles_job(spark, a.tables, a.out, strict=a.strict),
    "mutual-friends": lambda spark, a: jobs.mutual_friends_job(spark, a.tables, a.out),
    "reports": lambda spark, a: reports.write_reports(spark, a.tables, a.out),
    "export-adjacency": lambda spark, a: jobs.export_adjacency_text_job(
        spark, inputs.adjacency(spark, a.tables), a.out
    ),
    "clean-events": lambda spark, a: jobs.clean_events_job(spark, a.tables, a.out),
    "apply-events": lambda spark, a: jobs.apply_events_job(spark, a.stored, a.tables, a.out),
    "refresh-mutual-friends": lambda spark, a: jobs.refresh_mutual_friends_job(spark, a.stored, a.tables, a.out),
    "erase-users": lambda spark, a: jobs.erase_users_job(spark, a.tables, a.out),
    "stream-ingest-events": lambda spark, a: ingest.ingest_friend_events(spark, a.source, a.out),
    "stream-changes-per-hour": lambda spark, a: hourly.count_changes_per_hour(spark, a.source, a.out),
    "stream-answer-requests": lambda spark, a: requests.answer_pair_requests(
        spark, inputs.adjacency(spark, a.tables), a.source, a.out
    ),
    "stream-upsert-friend-lists": lambda spark, a: upsert.upsert_friend_lists(
        spark, inputs.adjacency(spark, a.tables), a.source, a.out
    ),
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="friendgraph")
    sub = parser.add_subparsers(dest="kind", required=True)
    q = sub.add_parser("query", help="write one query's result as a table")
    q.add_argument("name", choices=sorted(QUERIES))
    j = sub.add_parser("job", help="run a writing job")
    j.add_argument("name", choices=sorted(JOBS))
    for p in (q, j):
        p.add_argument("--tables", required=True, help="folder of the raw Parquet tables")
        p.add_argument("--out", required=True, help="output folder")
    j.add_argument("--source", help="folder of arriving files (streaming jobs)")
    j.add_argument("--stored", help="earlier version of the table to update (apply-events, refresh-mutual-friends)")
    j.add_argument("--strict", action="store_true", help="fail on the first unusable input row")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"friendgraph-{args.name}").getOrCreate()
    if args.kind == "query":
        write_table(QUERIES[args.name](spark, args.tables), args.out)
    else:
        if args.name.startswith("stream-") and not args.source:
            parser.error("streaming jobs need --source")
        if args.name in ("apply-events", "refresh-mutual-friends") and not args.stored:
            parser.error(f"{args.name} needs --stored")
        JOBS[args.name](spark, args)


if __name__ == "__main__":
    main()
