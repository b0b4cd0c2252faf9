"""Command line for scheduled runs (use with ``spark-submit``, which supplies the cluster).

    python -m seqdock jobs
    python -m seqdock job NAME TABLES_DIR [--output PATH] [--format parquet|csv|json]
    python -m seqdock intake --folder DIR --store DIR --sheet PATH [--species S] [--genome-size N]
                             [--outdir DIR] [--timeout SECONDS] [--parallelism N] [--pattern REGEX]
                             [--dry-run]
    python -m seqdock discover --folder DIR --sheet PATH [--species S] [--genome-size N] [--pattern REGEX]
    python -m seqdock register --store DIR --sheet PATH
    python -m seqdock process --store DIR [--sample NAME ...] [--outdir DIR] [--timeout SECONDS]
                              [--parallelism N]
    python -m seqdock reanalyse --folder DIR --store DIR [--outdir DIR] [--timeout SECONDS]
                                [--parallelism N]
    python -m seqdock watch --folder DIR --store DIR --checkpoint DIR [--every MINUTES]
                            [--process] [--outdir DIR] [--timeout SECONDS] [--pattern REGEX]

``job`` runs one report or check of :mod:`seqdock.jobs` over the service's tables and writes
the result (or shows its first rows). ``intake`` discovers, registers and processes one folder
and prints the run's counts. ``discover``, ``register`` and ``process`` are its steps, each on its own:
write the sheet of the paired samples, register a sheet's unseen samples, and analyse all pending
samples or only those named. ``reanalyse`` analyses samples again whose files changed since. ``watch`` starts the folder watcher and blocks. The analysis is
the default command run as a child process on the executors; ``intake --dry-run`` only prints
the commands of the store's pending samples, discovering and running nothing.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame, SparkSession

from seqdock.functions import READ_FILE_PATTERN

PATTERN_HELP = "regular expression for read-file names: group 1 is the sample, group 2 the mate (1 or 2)"


def table_jobs() -> dict:
    """Name to function for every job of :mod:`seqdock.jobs` that takes (spark, tables_dir)."""
    import seqdock.jobs as jobs

    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or name in jobs.INPUT_VIEWS or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "tables_dir"]:
            out[name] = fn
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m seqdock", description="Sequencing-sample intake on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    sub.add_parser("jobs", help="list the report and check jobs")

    job = sub.add_parser("job", help="run one report or check over the tables")
    job.add_argument("name")
    job.add_argument("tables_dir")
    job.add_argument("--output", help="write the result here (replacing it); default: show rows")
    job.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    intake = sub.add_parser("intake", help="discover, register and process one folder")
    intake.add_argument("--folder", required=True)
    intake.add_argument("--store", required=True)
    intake.add_argument("--sheet", required=True, help="where the sample sheet is written")
    intake.add_argument("--species")
    intake.add_argument("--genome-size", type=int)
    intake.add_argument("--outdir")
    intake.add_argument("--timeout", type=float)
    intake.add_argument("--parallelism", type=int)
    intake.add_argument("--pattern", default=READ_FILE_PATTERN, help=PATTERN_HELP)
    intake.add_argument("--dry-run", action="store_true")

    discover = sub.add_parser("discover", help="write the sheet of the samples paired in a folder")
    discover.add_argument("--folder", required=True)
    discover.add_argument("--sheet", required=True, help="where the sample sheet is written")
    discover.add_argument("--species")
    discover.add_argument("--genome-size", type=int)
    discover.add_argument("--pattern", default=READ_FILE_PATTERN, help=PATTERN_HELP)

    register = sub.add_parser("register", help="register the unseen samples of a sheet")
    register.add_argument("--store", required=True)
    register.add_argument("--sheet", required=True)

    process = sub.add_parser("process", help="analyse pending samples")
    process.add_argument("--sample", action="append", help="only this pending sample; may be repeated")
    reanalyse = sub.add_parser("reanalyse", help="analyse samples again whose read files changed")
    reanalyse.add_argument("--folder", required=True)
    for step in (process, reanalyse):
        step.add_argument("--store", required=True)
        step.add_argument("--outdir")
        step.add_argument("--timeout", type=float)
        step.add_argument("--parallelism", type=int)

    watch = sub.add_parser("watch", help="register (and process) samples as files arrive")
    watch.add_argument("--folder", required=True)
    watch.add_argument("--store", required=True)
    watch.add_argument("--checkpoint", required=True)
    watch.add_argument("--every", type=float, default=1.0, help="minutes between micro-batches")
    watch.add_argument("--species")
    watch.add_argument("--genome-size", type=int)
    watch.add_argument("--process", action="store_true")
    watch.add_argument("--outdir")
    watch.add_argument("--timeout", type=float)
    watch.add_argument("--pattern", default=READ_FILE_PATTERN, help=PATTERN_HELP)
    return p


def every_minutes(minutes: float) -> dict:
    """A processing-time trigger; Spark takes fractions only of seconds."""
    millis = round(minutes * 60_000)
    if millis < 1:
        raise ValueError("--every must be at least a millisecond")
    seconds, rest = divmod(millis, 1000)
    text = f"{seconds}.{rest:03d}".rstrip("0").rstrip(".")
    return {"processingTime": f"{text} seconds"}


def _emit(df: DataFrame, output: str | None, fmt: str) -> None:
    if output:
        df.write.mode("overwrite").format(fmt).save(output)
    else:
        df.show(50, truncate=False)


def _discover(spark: SparkSession, args: argparse.Namespace) -> None:
    from seqdock.operators import discover_samples
    from seqdock.session import qualified_path
    from seqdock.sources import list_read_files, observe_folder, write_manifest

    files = list_read_files(observe_folder(spark, args.folder), qualified_path(spark, args.folder))
    write_manifest(discover_samples(files, args.species, args.genome_size, pattern=args.pattern), args.sheet)


def _run_step(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """One step of an intake on the store; the rows it registered or the outcomes of its analyses."""
    from seqdock import plans
    from seqdock.operators import CommandProcessor
    from seqdock.session import qualified_path
    from seqdock.sources import Store, list_read_files, observe_folder, read_manifest

    store = Store(spark, args.store)
    if args.command == "register":
        return plans.register_new_samples(store, read_manifest(spark, args.sheet))
    run = {"timeout": args.timeout, "parallelism": args.parallelism, "outdir": args.outdir}
    processor = CommandProcessor(timeout=args.timeout)
    if args.command == "reanalyse":
        files = list_read_files(observe_folder(spark, args.folder), qualified_path(spark, args.folder))
        return plans.reanalyse_stale_samples(store, files, processor, **run)
    if args.sample:
        names = spark.createDataFrame([(s,) for s in args.sample], "sample string")
        return plans.run_selected_samples(store, names, processor, **run)
    return plans.process_pending_samples(store, processor, **run)


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, fn in sorted(table_jobs().items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}\t{doc}")
        return 0

    spark = spark or SparkSession.builder.appName(f"seqdock-{args.command}").getOrCreate()
    from seqdock.operators import CommandProcessor, build_invocations, pending_samples
    from seqdock.plans import run_intake
    from seqdock.sources import Store, observe_folder
    from seqdock.streaming import folder_stream, watch_folder

    if args.command == "job":
        found = table_jobs()
        if args.name not in found:
            print(f"unknown job {args.name!r}; see `python -m seqdock jobs`", file=sys.stderr)
            return 2
        _emit(found[args.name](spark, args.tables_dir), args.output, args.format)
        return 0

    if args.command == "discover":
        _discover(spark, args)
        return 0
    if args.command in ("register", "process", "reanalyse"):
        _run_step(spark, args).show(50, truncate=False)
        return 0

    store = Store(spark, args.store)
    if args.command == "intake":
        if args.dry_run:
            store.create_registry()
            build_invocations(pending_samples(store.registry()), args.outdir).show(50, truncate=False)
            return 0
        summary = run_intake(
            store,
            observe_folder(spark, args.folder),
            args.sheet,
            CommandProcessor(timeout=args.timeout),
            species=args.species,
            genome_size=args.genome_size,
            timeout=args.timeout,
            parallelism=args.parallelism,
            outdir=args.outdir,
            root=args.folder,
            pattern=args.pattern,
        )
        print(summary.first().asDict())
        return 0

    query = watch_folder(
        store,
        folder_stream(spark, args.folder),
        args.checkpoint,
        species=args.species,
        genome_size=args.genome_size,
        processor=CommandProcessor(timeout=args.timeout) if args.process else None,
        trigger=every_minutes(args.every),
        timeout=args.timeout,
        outdir=args.outdir,
        query_name="seqdock-watch",
        root=args.folder,
        pattern=args.pattern,
    )
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
