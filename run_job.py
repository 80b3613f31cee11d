"""Run one of the library's jobs from the command line.

    spark-submit run_job.py top_aircraft /data/flights.parquet /out/top_aircraft
    spark-submit run_job.py accident_model /data/drivers.parquet /models stage=Production

The arguments are those of the job's function after the session, in order or as
``name=value``. Without a job, all jobs are listed. A job that returns a table
shows it.
"""

from __future__ import annotations

import inspect
import sys

from pyspark.sql import DataFrame

from quarry.plans import clients, drivers, flights, locations, sessions, taxi
from quarry.session import build_session

JOBS = {name.removesuffix("_job"): job
        for module in (clients, drivers, flights, locations, sessions, taxi)
        for name, job in vars(module).items() if name.endswith("_job")}


def usage() -> str:
    return "\n".join(" ".join([name, *list(inspect.signature(job).parameters)[1:]])
                     for name, job in sorted(JOBS.items()))


def main(arguments: list[str]) -> int:
    """Run the named job; 2 if there is none of that name or its arguments don't fit."""
    name, *rest = arguments or [""]
    if name not in JOBS:
        print(f"jobs and their arguments:\n{usage()}", file=sys.stderr)
        return 2
    signature = inspect.signature(JOBS[name])
    named = dict(a.split("=", 1) for a in rest if a.split("=", 1)[0] in signature.parameters and "=" in a)
    paths = [a for a in rest if a.split("=", 1)[0] not in named]
    try:
        signature.bind(None, *paths, **named)
    except TypeError as error:
        print(f"{name}: {error}\n{usage()}", file=sys.stderr)
        return 2
    result = JOBS[name](build_session(app_name=name), *paths, **named)
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(result)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
