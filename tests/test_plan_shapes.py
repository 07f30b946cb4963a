"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from fevercast.model.design import prepare_model_rows
from fevercast.model.fitting import fit_models
from fevercast.model.scoring import score
from fevercast.plans import model_inputs, training, weather_scans
from tests.support import settings


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Disable automatic broadcast joins so that Spark plans as it would for large tables."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with settings(spark, conf):
        yield


def test_scan_pushes_down_date_filters_and_prunes_columns(spark, small_dir):
    plan = get_physical_plan(training.temperature_feature(spark, small_dir))
    assert (
        "GreaterThanOrEqual(obs_date,2010-01-01), LessThan(obs_date,2023-12-31)" in plan
    )
    assert "ReadSchema: struct<obs_date:date,dbt_max:double,district_id:bigint>" in plan


@pytest.mark.parametrize(
    "query",
    [weather_scans.temperature_weekly_files, weather_scans.drop_repeated_header],
)
def test_shuffles_are_keyed_or_preaggregated_by_block(spark, small_dir, query):
    plan = get_physical_plan(query(spark, small_dir))
    shuffles = re.findall(r"hashpartitioning\(([^)]*).*\n(.*)", plan)
    assert shuffles and all(
        "block" in key or re.search(r"Aggregate\(keys=.*block", child)
        for key, child in shuffles
    )
    assert "Python" not in plan and "Arrow" not in plan


def test_scoring_uses_equi_join_and_stays_under_jit_method_size_limit(
    spark, small_dir, capsys
):
    dataset, experiment = model_inputs.load_standard_inputs(spark, small_dir)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        score(
            dataset,
            fit_models(prepare_model_rows(dataset, experiment), experiment),
            experiment,
        ).explain("codegen")
    codegen_output = capsys.readouterr().out
    assert "SortMergeJoin" in codegen_output
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", codegen_output))) < 8000
