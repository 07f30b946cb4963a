"""Command-line interface: ``python -m fevercast [--database NAME] COMMAND ...``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from fevercast.plans import (
    calibration,
    case_loads,
    chain,
    evaluation,
    exchange,
    extension,
    forecasts,
    horizons,
    likelihoods,
    outlooks,
    sea,
    sites,
    strict_loads,
    training,
    trends,
    weather_loads,
)
from fevercast.runtime import build_session, staging_scope
from fevercast.sinks.warehouse import Warehouse
from fevercast.sources.stored import SCHEMAS, ParquetFolder

# Each argument is passed to the job's parameter of the same name.
CLI_ARGUMENTS = {
    "delivery": {"help": "folder of delivered files"},
    "weather_files": {"help": "folder of delivered rain and temperature files"},
    "bulletins": {"help": "folder of saved sea-temperature bulletins"},
    "case_layers": {"help": "folder of delivered map layers"},
    "experiment": {"type": Path, "help": "experiment file"},
    "experiments": {"type": Path, "nargs": "+", "help": "experiment files"},
    "csv_path": {"help": "CSV file or folder of CSV files"},
    "test_years": {"type": int, "nargs": "+", "help": "ISO years to predict"},
    "horizons": {"type": int, "nargs": "+", "help": "numbers of weeks to look ahead"},
    "dataset": {"help": "name of the dataset's table"},
    "folder": {"help": "folder in which the export gets a subfolder"},
    "table": {"choices": list(SCHEMAS), "help": "stored table"},
    "--table": {"help": "target table"},
    "--tables": {
        "help": "read the source tables from this Parquet folder instead of the database"
    },
    "--keys": {"nargs": "*", "help": "series keys, in place of the experiment's"},
    "--weekly-folders": {
        "nargs": "+",
        "help": "folders in which weekly files count; * is any text",
    },
    "--until": {
        "type": date.fromisoformat,
        "help": "Monday of the first week that is still being reported",
    },
    "--draws": {"type": int, "help": "number of posterior draws"},
    "--seed": {"type": int, "help": "seed of the posterior draws"},
    "--bins": {
        "type": int,
        "help": "number of equally likely parts of a count's range",
    },
    "--usual-share": {
        "type": float,
        "help": "share of the fitted weeks whose rate counts as usual",
    },
    "--reopen": {"action": "store_true", "help": "read the closed weeks again"},
    "--multiline": {
        "action": "store_true",
        "help": "let quoted cells hold line breaks",
    },
    "--fail-if-refused": {
        "action": "store_true",
        "help": "store nothing if any file is refused",
    },
    "--keep-humidity": {
        "action": "store_true",
        "help": "load the humidity columns too",
    },
    "--keep-unreleased": {
        "action": "store_true",
        "help": "load sites without a release too",
    },
}

_WEATHER_LOAD_ARGS = ["delivery", "--table", "--weekly-folders"]
_CLIMATE_FILE_ARGS = ["weather_files", "bulletins", "--weekly-folders"]

COMMANDS: dict[str, tuple[Callable, list[str]]] = {
    "load-rainfall": (
        weather_loads.load_rainfall,
        [*_WEATHER_LOAD_ARGS, "--multiline"],
    ),
    "load-temperature": (
        weather_loads.load_temperature,
        [*_WEATHER_LOAD_ARGS, "--multiline", "--keep-humidity"],
    ),
    "merge-temperature": (weather_loads.merge_temperature_delivery, _WEATHER_LOAD_ARGS),
    "load-strictly": (
        strict_loads.load_strictly,
        [*_CLIMATE_FILE_ARGS, "--fail-if-refused"],
    ),
    "load-sea-surface": (sea.load_sea_surface, ["delivery", "--table"]),
    "load-sites": (
        sites.load_release_sites,
        ["delivery", "--table", "--keep-unreleased"],
    ),
    "load-sites-strictly": (sites.load_sites_strictly, ["delivery", "--table"]),
    "load-cases": (case_loads.load_cases, ["delivery", "--table"]),
    "import-csv": (exchange.import_csv, ["csv_path", "table"]),
    "climate-features": (
        training.build_climate_features,
        [*_CLIMATE_FILE_ARGS, "--table"],
    ),
    "training-table": (training.publish_dataset, ["experiment", "--tables", "--keys"]),
    "start-dataset": (extension.start_dataset, ["dataset", "--tables"]),
    "extend-dataset": (
        extension.extend_dataset,
        ["dataset", "--tables", "--until", "--reopen"],
    ),
    "export": (exchange.export_dataset, ["dataset", "folder"]),
    "forecast": (forecasts.forecast, ["experiment", "--tables"]),
    "forecast-from-sources": (
        forecasts.forecast_from_sources,
        ["experiment", "--tables"],
    ),
    "forecast-from-files": (
        chain.forecast_from_deliveries,
        [*_CLIMATE_FILE_ARGS, "case_layers", "experiment", "--tables"],
    ),
    "forecast-ahead": (horizons.forecast_ahead, ["experiment", "horizons", "--tables"]),
    "forecast-holdout": (forecasts.forecast_holdout, ["experiment", "csv_path"]),
    "forecast-pooled": (forecasts.forecast_pooled, ["experiment", "--tables"]),
    "outlook": (outlooks.outlook, ["experiment", "--tables", "--draws", "--seed"]),
    "smooth": (trends.smooth_districts, ["experiment", "--tables"]),
    "find-false-zeros": (likelihoods.find_false_zeros, ["experiment", "--tables"]),
    "compare-families": (likelihoods.compare_families, ["experiments", "--tables"]),
    "choose-family": (likelihoods.choose_family, ["experiment", "--tables"]),
    "check-calibration": (
        calibration.check_calibration,
        ["experiment", "--tables", "--bins"],
    ),
    "warn-of-outbreaks": (
        calibration.warn_of_outbreaks,
        ["experiment", "--tables", "--usual-share"],
    ),
    "refit": (forecasts.refit_quickly, ["experiment", "--tables"]),
    "regress": (forecasts.regress_pooled, ["experiment", "--tables"]),
    "evaluate": (evaluation.evaluate, ["experiments", "--tables"]),
    "backtest": (evaluation.backtest, ["experiment", "test_years", "--tables"]),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fevercast")
    parser.add_argument(
        "--database", default="fevercast", help="catalog database to read and write"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (job, arg_names) in COMMANDS.items():
        summary = job.__doc__.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **CLI_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fevercast").setLevel(logging.INFO)

    # Tables must persist across runs, so use the Hive metastore rather than Spark's in-memory catalog.
    spark = build_session(settings={"spark.sql.catalogImplementation": "hive"})
    job = args.pop("job")
    warehouse = Warehouse.open(spark, args.pop("database"))
    if "tables" in args:
        args["tables"] = ParquetFolder(spark, args["tables"])
    with staging_scope(spark):
        result = job(warehouse, **args)
        if isinstance(result, DataFrame):
            result.show()
        else:
            print(result)
