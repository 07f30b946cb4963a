"""Tests for experiment configs, the jobs that run them and the CLI."""

import inspect
from dataclasses import replace
from datetime import date

import pytest
import yaml

from fevercast import cli
from fevercast.functions.dates import Period
from fevercast.model.experiment import Term, builtin_experiment, load_experiment
from fevercast.plans import evaluation, forecasts
from fevercast.plans.model_inputs import build_masked_targets
from fevercast.sources.stored import ParquetFolder
from tests.deliveries import table, write_files
from tests.support import SimulatedInterrupt, assert_rows_equal, stopping

SETTINGS = {
    "dataset": "weekly",
    "target": "cases",
    "train": {"start_time": "2015-01-05", "end_time": date(2022, 1, 3)},
    "test": {"start_time": date(2022, 1, 3), "end_time": date(2023, 1, 2)},
    "model": {
        "inla": {
            "offset": "log(population / 1000)",
            "control": {"fixed": {"prec.intercept": 2}},
        },
        "hyperparameters": [
            {"prec": {"prior": "pc.prec", "param": [0.3, {"x": 0.05}]}}
        ],
    },
    "features": [
        {"name": "days_since_switch", "bins": 6, "model": "rw2", "scale_model": "TRUE"}
    ],
    "random_effects": [{"name": "year", "model": "iid", "cyclic": "FALSE"}],
}


def write_experiment_file(folder, **overrides):
    return (
        write_files(folder, {"trial.yaml": yaml.safe_dump(SETTINGS | overrides)})
        / "trial.yaml"
    )


def test_parses_nested_settings_quoted_booleans_and_labelled_numbers(tmp_path):
    experiment = load_experiment(write_experiment_file(tmp_path))
    assert (experiment.name, experiment.period) == (
        "trial",
        Period(date(2015, 1, 5), date(2023, 1, 2)),
    )
    assert experiment.terms == (
        Term("iso_year", "iid"),
        Term("days_since_switch", bins=6, scaled=True),
    )
    assert (experiment.exposure_unit, experiment.intercept_precision) == (1000, 2)
    assert (experiment.sd_limit, experiment.sd_limit_probability) == (0.3, 0.05)


def test_config_overriding_family_inherits_other_model_settings(tmp_path):
    base = load_experiment(write_experiment_file(tmp_path))
    write_files(
        tmp_path,
        {"other.yaml": "extends: trial.yaml\nmodel: {inla: {family: poisson}}"},
    )
    assert load_experiment(tmp_path / "other.yaml") == replace(
        base, name="other", family="poisson"
    )


@pytest.mark.parametrize(
    "changes",
    [
        {"model": {"horizon": 2}},
        {"model": {"family": "gaussian"}},
        {"model": {"offset": "sqrt(population)"}},
        {"features": [{"name": "x", "bins": 0, "model": "rw2"}]},
        {"random_effects": [{"name": "x", "model": "ar2"}]},
        {"random_effects": [{"name": "x", "model": "ar1", "cyclic": True}]},
        {"train": {"start_time": "2023-01-01", "end_time": "2022-01-01"}},
        {"test": {"start_time": "2023-01-01"}},
    ],
)
def test_rejects_invalid_experiments(tmp_path, changes):
    with pytest.raises(ValueError):
        load_experiment(write_experiment_file(tmp_path, **changes))


def test_target_masks_differ_outside_train_and_test_periods(spark):
    weeks = [(2022, 51), (2022, 52), (2023, 51), (2023, 52)]
    rows = [
        (1, date.fromisocalendar(year, week, 1), year, week, 0.0, 0, 0.0, 0, 5, 100)
        for year, week in weeks
    ]
    input_df = table(spark, "forecast_inputs", rows)
    experiment = builtin_experiment("short")
    masked_df = build_masked_targets(input_df, experiment).select(
        "year_week", "cases", "cases_train_only"
    )
    assert_rows_equal(
        masked_df,
        [(202251, 5, 5), (202252, None, None), (202351, None, None), (202352, 5, None)],
    )
    overlapping = replace(
        experiment,
        train=Period(date(2020, 1, 1), date(2023, 6, 1)),
        target="population",
    )
    assert (
        build_masked_targets(input_df, overlapping)
        .filter("year_week = 202252")
        .first()
        .population_train_only
        == 100
    )


def test_rerun_overwrites_outputs_and_stored_models_predict_without_refitting(
    spark, warehouse, small_dir, monkeypatch
):
    tables = ParquetFolder(spark, small_dir)
    experiment = replace(builtin_experiment("short"), min_fitted_rows=300)
    first_result = forecasts.forecast(warehouse, experiment, tables).toArrow()
    assert_rows_equal(forecasts.forecast(warehouse, experiment, tables), first_result)
    assert [row.status for row in warehouse.read("short_trouble").collect()] == [
        "too short"
    ]
    with stopping(monkeypatch, forecasts, "fit_models"):
        assert_rows_equal(
            forecasts.predict(warehouse, experiment, tables.read("forecast_inputs")),
            first_result,
        )


def test_national_job_resumes_from_stored_training_table(
    spark, warehouse, small_dir, monkeypatch
):
    args = warehouse, builtin_experiment("national"), ParquetFolder(spark, small_dir)
    with stopping(monkeypatch, forecasts, "fit_and_score"), pytest.raises(
        SimulatedInterrupt
    ):
        forecasts.forecast_from_sources(*args)
    with stopping(monkeypatch, forecasts, "publish_dataset"):
        assert forecasts.forecast_from_sources(*args).count() > 200


def test_resumed_backtest_skips_completed_years(
    spark, warehouse, small_dir, monkeypatch
):
    args = (
        warehouse,
        builtin_experiment("long"),
        [2021, 2022],
        ParquetFolder(spark, small_dir),
    )

    def interrupt_at(year):
        return stopping(
            monkeypatch,
            evaluation,
            "held_out_predictions",
            lambda _, fold: fold.name == f"long_{year}",
        )

    with interrupt_at(2022), pytest.raises(SimulatedInterrupt):
        evaluation.backtest(*args)
    with interrupt_at(2021):
        assert_rows_equal(
            evaluation.backtest(*args).select("test_year").distinct(),
            [(2021,), (2022,)],
        )
    assert warehouse.read("long_2021_errors").count() == 1


def test_cli_forecasts_from_training_table_exported_to_csv(
    warehouse, small_dir, tmp_path, capsys
):
    experiment_path = str(write_experiment_file(tmp_path))
    export_dir = str(tmp_path / "export")
    for command in (
        ["training-table", experiment_path, "--tables", small_dir],
        ["export", "weekly", export_dir],
        ["forecast-holdout", experiment_path, f"{export_dir}/weekly"],
    ):
        cli.main(["--database", warehouse.database, *command])
    assert (
        warehouse.read("trial_holdout").filter("phase = 'test' AND mean > 0").count()
        > 45
    )
    assert "upper" in capsys.readouterr().out


def test_load_command_reports_row_counts(warehouse, tmp_path, capsys):
    csv_text = "Station,Year,Month,Day,Total Rain\nS1,2022,1,2,3\nS1,2022,13,2,3\n"
    write_files(tmp_path, {"weather_2022/Rain 1.csv": csv_text})
    cli.main(
        [
            "--database",
            warehouse.database,
            "load-rainfall",
            str(tmp_path),
            "--table",
            "rain",
        ]
    )
    assert "loaded_rows=1, skipped_rows=0, rejected_rows=1" in capsys.readouterr().out


def test_builds_training_table_from_national_files_without_districts(
    warehouse, tmp_path
):
    files = {
        "weather/weather_2022/Rain 1.csv": "Station,Year,Month,Day,Total Rain\nS1,2022,1,4,0",
        "weather/weather_2022/Temp 1.csv": "header\nS1,2022,1,4,27,80,31,24",
        "sea/bulletin.txt": "\n\n\n\n05JAN2022     1.0 1.0     1.0 1.0     27.0 0.5",
        "strains.csv": "Week_Date,serotype_strain,serotype_count,cases_total,cases_serotyped\n2022-01-03,D2,3,40,3",
        "population.csv": '"cal_year", Population\n2022,5000',
    }
    experiment_path = write_experiment_file(write_files(tmp_path, files))
    for command in (
        ["climate-features", tmp_path / "weather", tmp_path / "sea"],
        ["import-csv", tmp_path / "strains.csv", "strain_weeks"],
        ["import-csv", tmp_path / "population.csv", "population"],
        ["training-table", experiment_path],
    ):
        cli.main(["--database", warehouse.database, *map(str, command)])
    assert_rows_equal(
        warehouse.read("weekly"),
        [(2022, 1, 0.0, 0, 0.0, 1, 40, 5000, date(2022, 1, 3))],
    )


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_arguments_match_job_signature(command):
    job, arguments = cli.COMMANDS[command]
    inspect.signature(job).bind(
        None, **{name.lstrip("-").replace("-", "_"): None for name in arguments}
    )
