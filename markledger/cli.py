"""Command-line interface. See ``python -m markledger --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from markledger import model
from markledger.jobs import discover_jobs
from markledger.plans.loads.application import load_and_report
from markledger.plans.reports.publishing import ReportFolders
from markledger.plans.upkeep.compaction import TARGET_FILE_BYTES, compact
from markledger.plans.upkeep.learner_merges import LearnerMerge
from markledger.plans.upkeep.retention import LearnerPurge
from markledger.session import start_session
from markledger.sources.data_folder import DataFolder
from markledger.sources.database import Database
from markledger.streaming.awaiting_learners import ResultsAwaitingLearners
from markledger.streaming.base import LandingZone
from markledger.streaming.intake import DailyIngestionMonitor, StreamingResultLoader
from markledger.streaming.learners_at_risk import LearnersAtRisk
from markledger.streaming.module_monitors import ModuleStatus, RollingPassRate

# Streaming job name -> (job class, landing zone tables, extra constructor argument names).
STREAMING_JOBS = {
    "module_status": (ModuleStatus, [model.RESULTS], ["tables"]),
    "rolling_pass_rate": (RollingPassRate, [model.RESULTS], ["tables"]),
    "learners_at_risk": (LearnersAtRisk, [model.RESULTS], ["tables"]),
    "daily_intake": (DailyIngestionMonitor, [model.STAGED_RESULTS], []),
    "awaiting_learners": (
        ResultsAwaitingLearners,
        [model.STAGED_RESULTS, model.STAGED_LEARNERS],
        ["tables"],
    ),
    "load_results": (StreamingResultLoader, [model.STAGED_RESULTS], ["database"]),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("markledger").setLevel(logging.INFO)
    arguments.command(arguments)


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _run_job(arguments: argparse.Namespace) -> None:
    job = discover_jobs()[arguments.job]
    options = {"quality_dir": arguments.quality} if arguments.quality else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} has no measures of quality")
    result_df = job(start_session(arguments.master), arguments.input, **options)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        _preview(result_df, arguments)


def _run_load(arguments: argparse.Namespace) -> None:
    spark = start_session(arguments.master)
    options = {
        name: getattr(arguments, name) for name in ("location", "buckets", "rerun")
    }
    _preview(
        load_and_report(
            spark, arguments.input, arguments.namespace, arguments.output, **options
        ),
        arguments,
    )


def _run_maintenance(arguments: argparse.Namespace) -> None:
    database = Database.at(start_session(arguments.master), arguments.input)
    if arguments.task == "compact":
        for spec in model.TABLES:
            print(spec.name, compact(database, spec, arguments.target_bytes))
    elif arguments.task == "merge-learners":
        _preview(LearnerMerge(database).run().groupBy("action").count(), arguments)
    elif arguments.task == "purge":
        if not arguments.active_since:
            raise SystemExit("a purge needs --active-since")
        purge = LearnerPurge(database)
        purge.run(arguments.active_since)
        _preview(purge.module_figures(), arguments)
    else:
        database.unlock()


def _list_superseded_paths(arguments: argparse.Namespace) -> None:
    spark = start_session(arguments.master)
    database = Database.at(spark, arguments.input)
    table_folders = [database.folder(spec) for spec in model.TABLES]
    for folder in [
        *table_folders,
        *(ReportFolders(spark, report_dir) for report_dir in arguments.reports),
    ]:
        for path in folder.superseded():
            print(path)


def _run_stream(arguments: argparse.Namespace) -> None:
    spark = start_session(arguments.master)
    job_class, specs, source_names = STREAMING_JOBS[arguments.stream]
    source_factories = {
        "tables": lambda: DataFolder(spark, arguments.input),
        "database": lambda: Database.at(spark, arguments.input),
    }
    landing_zones = [
        LandingZone(
            spark,
            f"{arguments.inbox}/{spec.name}",
            spec.schema,
            arguments.max_bytes_per_batch,
        )
        for spec in specs
    ]
    job = job_class(
        arguments.state,
        *landing_zones,
        **{name: source_factories[name]() for name in source_names},
    )
    if arguments.every:
        job.start(arguments.every).awaitTermination()
    else:
        job.drain()
        _preview(job.current(), arguments)


def _preview(df: DataFrame, arguments: argparse.Namespace) -> None:
    df.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--input", required=True, help="a data folder, or the folder of a database"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    common.add_argument(
        "--rows", type=int, default=20, help="rows to print (default: %(default)s)"
    )

    parser = argparse.ArgumentParser(
        prog="markledger", description="Assessment data jobs on Apache Spark."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    run = commands.add_parser(
        "run", parents=[common], help="run one job; the input is never changed"
    )
    run.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    run.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, rows are printed",
    )
    run.add_argument(
        "--quality",
        help="folder that gathers a model's measures of quality, an edition per run",
    )
    run.set_defaults(command=_run_job)

    load = commands.add_parser(
        "load", parents=[common], help="load new deliveries and publish the reports"
    )
    load.add_argument(
        "--namespace", required=True, help="the database's name in the catalog"
    )
    load.add_argument(
        "--location", help="the database's folder (default: in the session's warehouse)"
    )
    load.add_argument(
        "--buckets",
        type=int,
        help="cluster a new database's tables into this many buckets",
    )
    load.add_argument("--output", required=True, help="folder for the reports")
    load.add_argument(
        "--rerun",
        action="store_true",
        help="judge finished loads again, to pick up late rows",
    )
    load.set_defaults(command=_run_load)

    upkeep = commands.add_parser(
        "upkeep", parents=[common], help="change the database whose folder is the input"
    )
    upkeep.add_argument(
        "task", choices=["compact", "merge-learners", "purge", "unlock"]
    )
    upkeep.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="size of a compacted file",
    )
    upkeep.add_argument(
        "--active-since",
        type=date.fromisoformat,
        help="a purge spares who has a result since then",
    )
    upkeep.set_defaults(command=_run_maintenance)

    superseded = commands.add_parser(
        "superseded", parents=[common], help="list the folders that may be expired"
    )
    superseded.add_argument(
        "--reports",
        action="append",
        default=[],
        help="a folder of reports to look through too",
    )
    superseded.set_defaults(command=_list_superseded_paths)

    watch = commands.add_parser(
        "watch", parents=[common], help="run a streaming job on the files that land"
    )
    watch.add_argument("stream", choices=STREAMING_JOBS)
    watch.add_argument(
        "--inbox", required=True, help="Parquet files land in <inbox>/<table name>"
    )
    watch.add_argument(
        "--state", required=True, help="folder for the stream's progress and output"
    )
    watch.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    watch.add_argument(
        "--max-bytes-per-batch", type=int, help="limit on the input of one micro-batch"
    )
    watch.set_defaults(command=_run_stream)
    return parser
