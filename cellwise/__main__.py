"""Command-line entry point: ``python -m cellwise --job NAME --PARAM PATH ...``.

The job is chosen by name from :data:`cellwise.plans.jobs.JOBS`; every input
and output location is an argument (any Hadoop file-system URI).  Run it with
``spark-submit`` on a cluster so that the session picks up the cluster's
settings, including ``spark.checkpoint.dir``.

Examples::

    spark-submit -m cellwise --job enrich_weather --hotels s3a://b/hotels \\
        --weather s3a://b/weather --gazetteer s3a://b/gazetteer --output s3a://b/result
    python -m cellwise --job extract_weather --weather data/weather --samples out/samples
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import sys

from cellwise.plans.jobs import JOBS
from cellwise.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cellwise")
    parser.add_argument("--job", required=True, choices=sorted(JOBS))
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    args, rest = parser.parse_known_args(argv)
    job = JOBS[args.job]

    sub = argparse.ArgumentParser(prog=f"cellwise --job {args.job}")
    params = [p for p in inspect.signature(job).parameters.values() if p.name != "spark"]
    for p in params:
        required = p.default is inspect.Parameter.empty
        if p.name == "day":
            sub.add_argument("--day", required=required, type=dt.date.fromisoformat,
                             default=None if required else p.default)
        elif isinstance(p.default, bool):
            sub.add_argument(f"--{p.name.replace('_', '-')}", dest=p.name, action="store_true")
        elif required or isinstance(p.default, str):
            sub.add_argument(f"--{p.name.replace('_', '-')}", dest=p.name, required=required,
                             default=None if required else p.default)
    opts = vars(sub.parse_args(rest))

    spark = build_session(app_name=f"cellwise-{args.job}", master=args.master)
    rows = job(spark, **opts)
    print(json.dumps({"job": args.job, "rows_written": rows}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
