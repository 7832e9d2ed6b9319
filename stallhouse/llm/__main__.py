"""Run one corpus query over a folder of tables: ``python -m stallhouse.llm NAME --data FOLDER --save FOLDER``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stallhouse.llm import queries
from stallhouse.session import get_cluster_session

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(query).parameters) == ["spark", "data_dir"]
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stallhouse.llm", description=queries.__doc__)
    parser.add_argument("name", choices=QUERIES)
    parser.add_argument("--data", required=True, help="folder of the tables")
    parser.add_argument(
        "--save", required=True, help="a new folder for the result, as Parquet"
    )
    args = parser.parse_args(argv)
    QUERIES[args.name](
        SparkSession.getActiveSession() or get_cluster_session(), args.data
    ).write.parquet(args.save)


if __name__ == "__main__":
    main()
