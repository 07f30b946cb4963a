"""Tests that the pipeline from raw files to forecast matches its individual stages and resumes after interruption."""

from datetime import timedelta

import pytest

from fevercast.features.training import climate_features
from fevercast.model.experiment import builtin_experiment
from fevercast.plans import chain
from fevercast.sources.stored import ParquetFolder
from tests.deliveries import read_stored_files, write_files
from tests.support import (
    SimulatedInterrupt,
    assert_rows_equal,
    connect_duckdb,
    stopping,
)

EXPERIMENT = builtin_experiment("national")


def compute_days_since_strain_switch(cases_pdf):
    """Return the days since the dominant strains changed for each week with a serotyped case."""
    serotyped_pdf = (
        cases_pdf.explode("serotype")
        .drop_duplicates()
        .query("serotype in (1, 2, 3, 4)")
    )
    days_by_week = {}
    prev_modes = set()
    prev_dominant = None
    days = 0
    for week, week_pdf in serotyped_pdf.groupby("week_date"):
        modes = set(week_pdf.serotype.mode())
        dominant = prev_modes if len(prev_modes) == 1 and prev_modes <= modes else modes
        days_by_week[week] = days = days + 7 if dominant == prev_dominant else 0
        prev_modes, prev_dominant = modes, dominant
    return days_by_week


def test_pipeline_forecasts_from_raw_files_and_resumes_after_interrupt(
    spark, warehouse, medium_dir, tmp_path, monkeypatch
):
    source_names = ("weather_lines", "bulletin_lines", "case_layers")
    input_dirs = [
        write_files(tmp_path / name, read_stored_files(medium_dir, name))
        for name in source_names
    ]
    args = warehouse, *input_dirs, EXPERIMENT, ParquetFolder(spark, medium_dir)
    with stopping(monkeypatch, chain, "fit_and_store"), pytest.raises(
        SimulatedInterrupt
    ):
        chain.forecast_from_deliveries(*args)
    with stopping(monkeypatch, chain, "load_cases"), stopping(
        monkeypatch, chain, "match_weeks"
    ):
        forecast_df = chain.forecast_from_deliveries(*args)

    weekly_pdf, cases = forecast_df.toArrow().to_pandas(), warehouse.read(
        "cases"
    ).where(EXPERIMENT.period.contains("onset_date"))
    cases = cases.select("case_id", "onset_date", "serotype").toArrow().to_pandas()
    cases["week_date"] = [day - timedelta(day.weekday()) for day in cases.onset_date]
    assert (
        weekly_pdf.cases_actual
        == weekly_pdf.week_date.map(cases.week_date.value_counts()).fillna(0)
    ).all()
    assert (
        weekly_pdf.days_since_switch
        == weekly_pdf.week_date.map(compute_days_since_strain_switch(cases)).fillna(0)
    ).all()
    population_by_year = (
        connect_duckdb(medium_dir)
        .table("district_population")
        .df()
        .groupby("cal_year")
        .population.sum()
    )
    assert weekly_pdf.population.tolist() == [
        population_by_year[day.isocalendar().year] for day in weekly_pdf.week_date
    ]
    assert (
        weekly_pdf["mean"].between(weekly_pdf.lower, weekly_pdf.upper).all()
        and weekly_pdf.cases_actual.sum() > 0
    )

    climate_df = climate_features(warehouse, EXPERIMENT.period).drop(
        "iso_year", "eweek"
    )
    assert_rows_equal(forecast_df.select(*climate_df.columns), climate_df)
    stage_counts = dict(warehouse.read("national_stages").collect())
    assert len(stage_counts) == 11 and all(
        warehouse.read(name).count() == count for name, count in stage_counts.items()
    )


def test_rejects_district_level_experiment(warehouse):
    with pytest.raises(ValueError, match="series keys"):
        chain.forecast_from_deliveries(
            warehouse, "weather", "sea", "layers", builtin_experiment("districts")
        )
