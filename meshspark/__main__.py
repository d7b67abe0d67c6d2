"""Run a named job from the command line.

    python -m meshspark JOB ROOT [--output PATH] [--format parquet]
    spark-submit --py-files meshspark.zip meshspark/__main__.py JOB ROOT --output PATH
    python -m meshspark --list

The job reads the platform's tables under ROOT.  With ``--output`` the
result is written there (Parquet by default); without it, a row count is
printed.
"""

from __future__ import annotations

import argparse
import sys

from meshspark.plans import jobs, stream_jobs


def registry() -> dict:
    found = {}
    for module in (jobs, stream_jobs):
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "root"):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="meshspark", description="Run a named meshspark job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the platform's tables")
    parser.add_argument("--output", help="write the result here")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = registry()
    if args.list or not args.job:
        print("\n".join(sorted(found)))
        return 0
    if args.job not in found or not args.root:
        parser.error(f"unknown job {args.job!r} or missing root")
    from meshspark.session import build_session

    spark = build_session()
    result = found[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").format(args.format).save(args.output)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
