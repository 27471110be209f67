"""Run one query from the command line.

    python -m fennec QUERY DATA_DIR [--out PATH] [--show N] [--param NAME=VALUE ...]

QUERY is a function name from ``fennec.plans`` (for example visitors_by_country);
DATA_DIR holds the tables as ``<name>.parquet``. Parameter values are parsed as
JSON when they can be (numbers, lists, true/false), otherwise taken as text.
With ``--out`` the result is written as Parquet; otherwise N rows are shown.
"""

from __future__ import annotations

import argparse
import inspect
import json
import sys

from fennec.plans import bank, propensity, spend, streams, visitors
from fennec.session import build_session

MODULES = (visitors, spend, streams, bank, propensity)


def find_query(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_") and fn.__module__ == module.__name__:
            return fn
    raise SystemExit(f"unknown query {name!r}")


def _value(text: str, default):
    """Text for text parameters; JSON (numbers, lists, true/false) otherwise."""
    if isinstance(default, str):
        return text
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m fennec", description=__doc__.split("\n\n")[0])
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    args = parser.parse_args(argv)
    query = find_query(args.query)
    signature = inspect.signature(query).parameters
    params = {}
    for item in args.param:
        key, _, value = item.partition("=")
        if key not in signature:
            raise SystemExit(f"{args.query} has no parameter {key!r}")
        params[key] = _value(value, signature[key].default)
    spark = build_session(master=args.master)
    result = query(spark, args.data_dir, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main(sys.argv[1:])
