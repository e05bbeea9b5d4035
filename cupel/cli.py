"""Command-line interface: ``python -m cupel <command>``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.cluster.session import build_session
from cupel.plans.medallion import full_refresh, leftovers, reload_source, run_sources
from cupel.plans.reports import REPORTS
from cupel.plans.sample_drops import SAMPLE_SOURCES, deliver_samples
from cupel.plans.settings import TableSettings, parse_settings, resolve_sources
from cupel.plans.simple_load import load_simple_tables
from cupel.plans.summary import summarize_gold
from cupel.shop import discover_jobs
from cupel.sources.vocabulary import DEFAULT_LOCALE, list_locales
from cupel.storage.warehouse import Warehouse


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cupel").setLevel(logging.INFO)
    parser = _build_parser()
    args = parser.parse_args(argv)
    if "root" in args:
        try:
            args.sources = _load_source_settings(
                args.settings, getattr(args, "names", [])
            )
        except (OSError, TypeError, ValueError) as exc:
            parser.error(str(exc))
    args.command(spark or build_session(settings=dict(args.conf)), args)


def _cmd_samples(spark: SparkSession, args: argparse.Namespace) -> None:
    row_counts = (
        {} if args.rows is None else {source.name: args.rows for source in args.sources}
    )
    deliver_samples(
        _create_warehouse(spark, args), args.sources, row_counts, args.locale, args.seed
    )


def _cmd_load(spark: SparkSession, args: argparse.Namespace) -> None:
    for table in load_simple_tables(_create_warehouse(spark, args), args.sources):
        print(table.name)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    run_sources(warehouse, args.sources).show(truncate=False)
    _check_purged(
        warehouse, [source for source in args.sources if source.erased_mailboxes]
    )


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    rebuild = reload_source if args.from_files else full_refresh
    selected_sources = [source for source in args.sources if source.name in args.names]
    for source in selected_sources:
        rebuild(warehouse, source)
    summarize_gold(warehouse, args.sources).show(truncate=False)
    _check_purged(warehouse, selected_sources)


def _cmd_summary(spark: SparkSession, args: argparse.Namespace) -> None:
    summarize_gold(_create_warehouse(spark, args), args.sources).show(truncate=False)


def _cmd_unused(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = _create_warehouse(spark, args)
    for catalog in sorted({source.catalog for source in args.sources}):
        for table_name in warehouse.table_names(catalog):
            for folder in warehouse.unused_folders(table_name):
                print(folder)


def _cmd_report(spark: SparkSession, args: argparse.Namespace) -> None:
    (source,) = (source for source in args.sources if source.name in args.names)
    deliver(REPORTS[args.report](_create_warehouse(spark, args), source), args.output)


def _cmd_shop(spark: SparkSession, args: argparse.Namespace) -> None:
    deliver(discover_jobs()[args.job](spark, args.data_dir), args.output)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.root, args.take_over_names)


def _check_purged(warehouse: Warehouse, sources: list[TableSettings]) -> None:
    """Fail if stale rows remain on disk, as they may expose values since hashed or erased."""
    if stale_folders := [
        folder for source in sources for folder in leftovers(warehouse, source)
    ]:
        raise SystemExit(
            "\n".join(
                ["purge these folders, which still hold old rows:", *stale_folders]
            )
        )


def deliver(df: DataFrame, output: str | None) -> None:
    """Write the DataFrame to ``output`` as Parquet, or show its first rows if no path is given."""
    if output:
        df.write.parquet(output)
    else:
        df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "cupel", description="Refine file drops into tables."
    )
    add_spark_conf_argument(parser)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument("--root", required=True, help="the warehouse folder")
        subparser.add_argument(
            "--settings", type=Path, help="a TOML file that lists the sources"
        )
        subparser.add_argument(
            "--take-over-names",
            action="store_true",
            help="repoint SQL names of another root",
        )
        subparser.set_defaults(command=handler)
        return subparser

    samples_parser = add_command(
        "samples",
        _cmd_samples,
        "append one drop of invented rows to each source's folder",
    )
    samples_parser.add_argument("--rows", type=int, help="rows per source")
    samples_parser.add_argument(
        "--locale", default=DEFAULT_LOCALE, choices=list_locales()
    )
    samples_parser.add_argument("--seed", type=int, default=0)
    add_command(
        "load", _cmd_load, "load each source's folder in full into an all-text table"
    )
    add_command(
        "run",
        _cmd_run,
        "take new files through bronze, silver and gold, then summarise gold",
    )
    refresh_parser = add_command(
        "refresh", _cmd_refresh, "rebuild silver and gold from bronze with new settings"
    )
    refresh_parser.add_argument(
        "names", nargs="+", metavar="source", help="a source to rebuild"
    )
    refresh_parser.add_argument(
        "--from-files", action="store_true", help="rebuild bronze as well"
    )
    add_command("summary", _cmd_summary, "recompute the summary of the gold tables")
    add_command("unused", _cmd_unused, "list the outdated folders that can be purged")

    report_parser = add_command(
        "report", _cmd_report, "report on the files, layers or merges of one source"
    )
    add_job_argument(report_parser, "report", REPORTS)
    report_parser.add_argument(
        "names", nargs=1, metavar="source", help="the source to report on"
    )

    shop_parser = subparsers.add_parser("shop", help="run one of the shop's jobs")
    add_job_argument(shop_parser, "job", discover_jobs())
    shop_parser.add_argument(
        "data_dir", help="the folder with the shop's Parquet tables"
    )
    shop_parser.set_defaults(command=_cmd_shop)
    return parser


def add_spark_conf_argument(parser: argparse.ArgumentParser) -> None:
    """Add a repeatable ``--conf`` option, parsed into (key, value) pairs."""
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )


def add_job_argument(
    parser: argparse.ArgumentParser, name: str, jobs: Mapping[str, Callable]
) -> None:
    """Add a job selection argument and ``--output``, using job docstrings as help text."""
    parser.add_argument(
        name, choices=jobs, metavar=name, help="one of those listed below"
    )
    parser.add_argument(
        "--output", help="write the result here as Parquet instead of showing it"
    )
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        f"{job_name}\n    {inspect.getdoc(job_func).splitlines()[0]}"
        for job_name, job_func in jobs.items()
    )


def _load_source_settings(
    settings_file: Path | None, required_names: list[str]
) -> list[TableSettings]:
    """Load source settings from a file, or use the sample source defaults if none is given."""
    if settings_file is None:
        sources = resolve_sources(SAMPLE_SOURCES)
    else:
        sources = parse_settings(settings_file.read_text(encoding="utf-8"))
    if missing_names := set(required_names) - {source.name for source in sources}:
        raise ValueError(f"there are no settings for {sorted(missing_names)}")
    return sources


def _parse_key_value(setting: str) -> tuple[str, str]:
    key, separator, value = setting.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {setting!r}")
    return key, value
