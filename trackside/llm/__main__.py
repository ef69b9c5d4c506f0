"""Run one corpus plan over a data folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from trackside.llm import plans
from trackside.session import build_session
from trackside.workspace import temporary_workspace


def main(argv: Sequence[str] | None = None) -> None:
    functions = inspect.getmembers(plans, inspect.isfunction)
    plans_by_name = {
        name: plan for name, plan in functions if plan.__module__ == plans.__name__
    }
    parser = argparse.ArgumentParser(
        prog="python -m trackside.llm", description=__doc__
    )
    parser.add_argument("plan", choices=plans_by_name)
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    with temporary_workspace(spark):
        plans_by_name[args.plan](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
