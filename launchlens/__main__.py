"""Run one job from the command line.

    python -m launchlens <job> <folder of input tables> [--as-of ISO] [--launch ISO] [--out PATH] [--show N]

Without --out the result is printed; with it the result is written as Parquet.
`contract_check` ends with an error code if the newest snapshot breaks the contract.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace

from launchlens import jobs
from launchlens.session import local_session


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m launchlens", description=__doc__.strip().splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result here as Parquet instead of printing it")
    parser.add_argument("--show", type=int, default=None, help="rows to print (default: all)")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    parser.add_argument("--as-of", default=None, help="refresh instant, ISO-8601 (default: the dashboard's)")
    parser.add_argument("--launch", default=None, help="launch instant, ISO-8601 (default: the dashboard's)")
    parser.add_argument("--store", default=None, help="lasting folder from which refreshes and streams continue")
    args = parser.parse_args(argv)
    if args.store and "store" not in inspect.signature(getattr(jobs, args.job)).parameters:
        parser.error(f"{args.job} continues nothing, so it takes no --store")
    cfg = jobs.DEFAULT
    if args.as_of:
        cfg = cfg.at(args.as_of)
    if args.launch:
        cfg = replace(cfg, launch=args.launch)
    spark = local_session(cores=args.master[6:-1] if args.master else "*")
    more = {"store": args.store} if args.store else {}
    result = getattr(jobs, args.job)(spark, args.folder, cfg, **more)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result = result.persist()
        result.show(result.count() if args.show is None else args.show, truncate=False)
    if args.job == "contract_check" and not result.where("not ok").isEmpty():
        raise SystemExit("the newest snapshot lacks keys or repeats them")


if __name__ == "__main__":
    main()
