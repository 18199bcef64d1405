"""The command line: ``python -m mansard <command>``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from mansard.jobs import JOBS
from mansard.plans.bronze.raw_tables import load_tables
from mansard.plans.quality.file_audit import rebuild_with_audit, compute_stage_totals
from mansard.plans.silver.run import SilverLayer
from mansard.plans.silver.transactions import PARIS_SALES, SaleScope
from mansard.schemas import PARIS_DISTRICTS
from mansard.session import build_session
from mansard.sources.csv_files import read_csv
from mansard.sources.file_lists import discover_files
from mansard.sources.landing import ingest
from mansard.sources.public import build_public_manifest
from mansard.sources.tables import Table, publish


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mansard", description="Housing open data on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(handler) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        return subparser

    download = command(_ingest)
    download.add_argument(
        "manifest",
        nargs="?",
        help="CSV or Parquet with source_key, url and filename; by default the public sources",
    )
    download.add_argument("bronze_dir")

    clean = command(_clean)
    clean.add_argument("bronze_dir")
    clean.add_argument("silver_dir")
    clean.add_argument("--department", default=PARIS_SALES.department)
    clean.add_argument("--nature", default=PARIS_SALES.nature)
    clean.add_argument("--lots", type=float, default=PARIS_SALES.lots)
    clean.add_argument(
        "--districts",
        type=float,
        nargs=2,
        default=PARIS_DISTRICTS,
        metavar=("FIRST", "LAST"),
    )
    clean.add_argument(
        "--audit",
        action="store_true",
        help="leave out only the files that do not load, and count each file's rows by stage",
    )

    tables = command(_tables)
    tables.add_argument("bronze_dir")
    tables.add_argument("tables_dir")

    run = command(_run)
    run.add_argument("job", choices=JOBS, metavar="job")
    run.add_argument("data_dir", help="folder of the input tables")
    run.add_argument("out_dir")

    command(_jobs)
    return parser


def _read_manifest(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return build_public_manifest(spark)
    return read_csv(spark, path) if path.endswith(".csv") else spark.read.parquet(path)


def _ingest(options: argparse.Namespace) -> None:
    """Download the sources of a manifest into the bronze folder."""
    manifest = _read_manifest(build_session(options.master), options.manifest)
    report = ingest(manifest, options.bronze_dir)
    report.groupBy("status").count().show()
    failures = report.filter("status <> 'ok'").select(
        "source_key", "status", "http_status"
    )
    failures.show(truncate=False)


def _clean(options: argparse.Namespace) -> None:
    """Clean the files of a bronze folder into the two silver tables."""
    scope = SaleScope(options.department, options.nature, options.lots)
    spark = build_session(options.master)
    silver = SilverLayer(spark, options.silver_dir, scope, tuple(options.districts))
    if options.audit:
        files = discover_files(spark, options.bronze_dir)
        outcomes, counts = rebuild_with_audit(silver, files, options.bronze_dir)
        compute_stage_totals(
            publish(counts, f"{options.silver_dir}/reports/file_counts")
        ).show()
    else:
        outcomes = silver.run(options.bronze_dir)
    silver.report(outcomes).show()
    for outcome in outcomes:
        print(f"{outcome.dataset.name}:", silver.table(outcome.dataset).path)


def _tables(options: argparse.Namespace) -> None:
    """Load the files of a bronze folder into the input tables that the jobs read."""
    left_out = load_tables(
        build_session(options.master), options.bronze_dir, options.tables_dir
    )
    left_out.show(truncate=False)


def _run(options: argparse.Namespace) -> None:
    """Run one job on the input tables and store its result."""
    spark = build_session(options.master)
    job = JOBS[options.job]
    stores = (
        {"out_dir": options.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = Table(spark, f"{options.out_dir}/results/{options.job}")
    written = result.replace(job(spark, options.data_dir, **stores))
    result.read().show()
    print(f"{written.n_rows} rows in", *result.folders())


def _jobs(options: argparse.Namespace) -> None:
    """List the jobs that can be run."""
    for name, job in JOBS.items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(arguments)
    options.handler(options)
