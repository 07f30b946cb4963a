"""Test helpers for joining forecasts to their weekly inputs and measuring forecast error."""

import numpy as np

from tests.support import connect_duckdb

KEY = ["series_id", "week_date"]
TEST_START, TEST_END = "2022-12-26", "2023-12-24"


def read_input_weeks(data_dir):
    """Read the distinct input rows with a positive population and flag them for the standard train/test split."""
    df = (
        connect_duckdb(data_dir)
        .sql("SELECT DISTINCT * FROM forecast_inputs WHERE population > 0")
        .to_arrow_table()
    )
    df = df.to_pandas(date_as_object=False)
    df["hidden"] = df.week_date.between(TEST_START, TEST_END)
    df["fitted"] = ~df.hidden & (df.cases >= 0)
    df["modelled"] = df.groupby("series_id").fitted.transform("sum") >= 52
    return df


def join_output_to_input(input_df, output_df):
    """Join the output to its input rows and assert that they match one-to-one."""
    joined_df = input_df.merge(output_df, on=KEY, validate="1:1", suffixes=("", "_out"))
    assert len(joined_df) == len(input_df) == len(output_df) > 0
    return joined_df


def error(forecast, cases):
    return (np.log1p(forecast) - np.log1p(cases)).abs().median()


def predict_baseline(df, train_mask):
    totals = (
        df[["cases", "population"]]
        .where(train_mask, axis=0)
        .groupby(df.series_id)
        .transform("sum")
    )
    return df.population * totals.cases / totals.population


def assert_beats_baseline(df, train_mask, test_mask):
    has_min_history = train_mask.groupby(df.series_id).transform("sum") >= 52
    assert (
        df[["mean", "lower", "upper"]]
        .notna()
        .eq(has_min_history, axis=0)
        .all(axis=None)
    )
    assert df.lower[has_min_history].between(0, df.upper[has_min_history]).all()
    for mask, max_ratio in [
        (train_mask & has_min_history, 0.7),
        (test_mask & has_min_history, 1),
    ]:
        assert error(df["mean"], df.cases[mask]) < max_ratio * error(
            predict_baseline(df, train_mask), df.cases[mask]
        )
