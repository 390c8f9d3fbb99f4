"""The command line writes query results and runs jobs."""

from __future__ import annotations

import os

from friendgraph.__main__ import main
from friendgraph.plans import mutual
from tests.conftest import data_root, spark_rows


def test_query_and_job_from_the_command_line(spark, scratch_dir):
    tables = os.path.join(data_root(), "sf0.001")
    main(["query", "mutual_friends_adjacent_pairs", "--tables", tables, "--out", f"{scratch_dir}/mutual"])
    written = spark.read.parquet(f"{scratch_dir}/mutual")
    assert spark_rows(written) == spark_rows(mutual.mutual_friends_adjacent_pairs(spark, tables))
    main(["job", "load-adjacency", "--tables", tables, "--out", f"{scratch_dir}/load"])
    assert spark.read.parquet(f"{scratch_dir}/load/adjacency").count() > 0
    assert os.path.isdir(f"{scratch_dir}/load/adjacency_rejects")
