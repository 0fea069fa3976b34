"""Run one job over a folder of tables and write its result.

    python -m cadenza JOB DATA_DIR OUTPUT [--master URL] [--work-dir DIR] [--format parquet]

JOB is any public function of :mod:`cadenza.plans.jobs` (``recommend``,
``rebuild_catalogue``, ``search_songs``, ...). The shared work folder comes
from the session's ``spark.checkpoint.dir``; ``--work-dir`` sets it only when
the cluster configuration does not.
"""

from __future__ import annotations

import argparse
import inspect

from cadenza.plans import jobs
from cadenza.session import build_session, ship_package


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "data_dir"]
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m cadenza", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--master", default=None)
    parser.add_argument("--work-dir", default=None)
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    spark = build_session(f"cadenza-{args.job}", args.master)
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        if not args.work_dir:
            parser.error("spark.checkpoint.dir is not set; pass --work-dir with a shared folder")
        spark.conf.set("spark.checkpoint.dir", args.work_dir)
    ship_package(spark)
    getattr(jobs, args.job)(spark, args.data_dir).write.mode("overwrite").format(args.format).save(args.output)


if __name__ == "__main__":
    main()
