"""Tests for column expressions on small edge-case inputs."""

import math
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fevercast.functions import codes, dates, parsing, values
from fevercast.functions.dates import Period
from fevercast.functions.likelihood import log_gamma, log_kernel, log_normalizer
from fevercast.operators.frames import create_local_df
from tests.support import settings


def apply_column_function(spark, function, inputs, data_type="string"):
    df = create_local_df(spark, [(value,) for value in inputs], f"x {data_type}")
    return [row[0] for row in df.select(function(F.col("x"))).collect()]


TEXT_CASES = {
    parsing.parse_measure: {
        "1.5": 1.5,
        "-3": -3.0,
        "+0.20": 0.2,
        "NaN": None,
        "1e3": None,
        ".5": None,
        "5.": None,
    },
    parsing.parse_digits: {
        " 007 ": 7,
        "-1": None,
        "1 2": None,
        "": None,
        "9" * 30: None,
        "٣": None,
        "4\n": None,
    },
    parsing.parse_whole_number: {
        "12": 12,
        "-3": -3,
        "12.00": 12,
        "12.5": None,
        "n/a": None,
    },
    parsing.parse_number_list: {
        "1, 3": [1, 3],
        " 2,2 ": [2, 2],
        None: [],
        " ": [],
        "2,": None,
        "1 3": None,
    },
    parsing.is_number_list: {
        None: True,
        "": True,
        "123456789": True,
        "1234567890": False,
        "pending": False,
    },
    parsing.parse_slashed_date: {
        "1/2/2015": date(2015, 2, 1),
        "31/2/2015": None,
        "1/2/15": None,
        "1/2/0000": None,
    },
    parsing.parse_iso_date: {
        "2024-2-29": date(2024, 2, 29),
        "2023-02-29": None,
        "2023": None,
    },
    parsing.parse_compact_date: {
        "20230109": date(2023, 1, 9),
        "2023019": None,
        "20231301": None,
    },
    parsing.parse_named_month_date: {
        "02SEP1981": date(1981, 9, 2),
        "06jAn1982": date(1982, 1, 6),
        "31FEB1982": None,
    },
    parsing.normalized_name: {
        '﻿ "Daily Rain Amount (mm)"\t': "dailyrainamount(mm)",
        "Été Max": "étémax",
    },
    parsing.cell_value: {' "a b" ': "a b", '""': None, None: None},
    codes.strain_code: {"D2": 2, "D0": 0, "d2": None, "D12": None, "untyped": None},
    codes.cluster_number: {" 012": 12, "0": None, "00": None, "n/a": None},
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_parsers_return_value_or_null(spark, function, ansi):
    cases = TEXT_CASES[function]
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert dict(zip(cases, apply_column_function(spark, function, cases))) == cases


def test_splits_value_and_anomaly_with_or_without_space(spark):
    texts = ["26.5-0.2", "27.1 0.4", "****.***", "27.1"]
    pairs = apply_column_function(
        spark, lambda x: F.array(*parsing.split_value_anomaly(x)), texts
    )
    assert pairs == [[26.5, -0.2], [27.1, 0.4], [None, None], [None, None]]


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        (
            "Rain 20230109-20230115.csv",
            {"9/1/2023": 9, "1/10/2023": 10, "16/1/2023": None, "2023-01-10": None},
        ),
        ("Rain20230101-20230228 (1).csv", {"1/2/2023": 32}),
        ("Rain 20230109-20230132.csv", {"9/1/2023": None}),
        ("Rain 20230109.csv", {"9/1/2023": None}),
    ],
)
def test_resolves_ambiguous_date_from_file_name(spark, name, expected):
    def parse_day_of_year(text):
        candidate_dates = parsing.parse_slashed_date(text), parsing.parse_slashed_date(
            text, day_first=False
        )
        return F.dayofyear(
            parsing.resolve_ambiguous_date(
                *candidate_dates, *parsing.extract_date_range(F.lit(name))
            )
        )

    assert apply_column_function(spark, parse_day_of_year, expected) == list(
        expected.values()
    )


def reference_split_line(line):
    cells, in_quotes = [""], False
    for character in line:
        in_quotes ^= character == '"'
        if character == "," and not in_quotes:
            cells.append("")
        else:
            cells[-1] += character
    return cells


@hypothesis_settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(',"a é', max_size=12), min_size=40, max_size=60))
def test_splits_cells_on_unquoted_commas(spark, lines):
    assert apply_column_function(spark, parsing.split_cells, lines) == [
        reference_split_line(line) for line in lines
    ]


def test_long_text_does_not_overflow_regex_stack(spark):
    assert apply_column_function(
        spark, lambda x: F.size(parsing.split_cells(x)), ['a"b,"' * 50_000 + ",c"]
    ) == [2]
    assert apply_column_function(
        spark, lambda x: F.size(parsing.parse_number_list(x)), ["1, " * 50_000 + "2"]
    ) == [50_001]


def test_week_keys_match_iso_calendar_at_year_boundary(spark):
    days = [
        date(year, 12, 24) + timedelta(days=offset)
        for year in range(2014, 2029)
        for offset in range(16)
    ]
    weeks = [day.isocalendar() for day in days]
    assert apply_column_function(spark, dates.year_week_of, days, "date") == [
        week.year * 100 + week.week for week in weeks
    ]
    week_starts = apply_column_function(
        spark,
        lambda day: dates.iso_week_start(dates.iso_year(day), F.weekofyear(day)),
        days,
        "date",
    )
    assert week_starts == [
        date.fromisocalendar(week.year, week.week, 1) for week in weeks
    ]
    assert week_starts == apply_column_function(spark, dates.week_start, days, "date")


def test_calendar_week_key_maps_end_of_2019_to_week_1(spark):
    assert apply_column_function(
        spark,
        lambda day: F.array(*dates.calendar_week_key(day)),
        [date(2019, 12, 30)],
        "date",
    ) == [[2019, 1]]


def test_period_end_is_exclusive(spark):
    period = Period(date(2020, 1, 1), date(2020, 1, 3))
    days = [date(2019, 12, 31), date(2020, 1, 1), date(2020, 1, 3), None]
    assert apply_column_function(
        spark, lambda _: period.contains("x"), days, "date"
    ) == [False, True, False, False]
    with pytest.raises(ValueError):
        Period(period.end, period.start)


def test_log_exposure_is_null_unless_population_is_positive(spark):
    assert apply_column_function(
        spark, values.log_exposure, [100_000, 0, -5, None], "bigint"
    ) == [0.0, None, None, None]


def test_log_gamma_is_accurate_for_small_and_large_arguments(spark):
    arguments = [0.01, 0.5, 1.0, 2.0, 7.3, 1e3, 1e9]
    assert apply_column_function(
        spark, log_gamma, arguments, "double"
    ) == pytest.approx(list(map(math.lgamma, arguments)), 1e-12, 1e-8)


def test_negative_binomial_pmf_has_expected_moments(spark):
    count = F.col("id").cast("double")
    size = F.lit(2.5)
    probability = F.exp(
        log_normalizer(count, size) + log_kernel(count, F.lit(math.log(10)), size)
    )
    moments = (
        spark.range(500)
        .agg(*[F.sum(probability * (count - 10) ** power) for power in (0, 1, 2)])
        .first()
    )
    assert list(moments) == pytest.approx([1, 0, 10 + 100 / 2.5], abs=1e-6)
