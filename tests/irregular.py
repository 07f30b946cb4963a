"""Generators for small tables that satisfy their key constraints but are otherwise as irregular as possible.

All data, including the deliberately corrupted text, is synthetic.
"""

import random
from datetime import date, datetime, timedelta
from math import nan

import pyarrow.parquet as pq

from fevercast.sources.stored import SCHEMAS
from fevercast.sources.weather import HEADER_ALIASES
from tests.deliveries import SITE_HEADER, make_layer, table, make_workbook

# Dates around the standard period boundaries, and around the ends of years with and without a week 53.
DAYS = [
    date(year, 1, 1) + timedelta(days=offset)
    for year in (2010, 2020, 2021, 2023, 2024)
    for offset in range(-20, 21)
]
DATE_FORMATS = ["%d/%m/%Y", "%m/%d/%Y", "%Y-%m-%d", "%d/%m/%y"]
STATIONS = [
    "S1",
    "s1",
    "S2",
    "S3",
    "Süd",
    "𝔖",
    "ｓ",
    "S123456789",
    "S1234567890",
    "S" * 51,
]
SEROTYPES = [
    None,
    "",
    " ",
    "1",
    " 2 ",
    "1, 3",
    "2,2",
    "4,",
    "01",
    "12",
    "pending",
    "1;3",
    "1234567890",
]
CLUSTERS = [None, "", "0", "00", "7", " 07 ", "12", "n/a", "-7", "7 7"]


def _generate_weather_lines(rng):
    file_names = [
        *(
            f"weather_1982_2021/Daily {name}.csv"
            for name in ("Rain 1982-2021", "DBT 2009-2021", "Rain 1982-2020")
        ),
        *(
            f"weather_2022/{name}"
            for name in (
                "Rain.csv",
                "Temp 1.csv",
                "rain.csv",
                "Rain/x.csv",
                "Temp.csv.bak",
            )
        ),
        *(
            f"{folder}/Weekly {measure}{date_range}.csv"
            for folder in (
                "weather_2022/From 27Jun2022",
                "weather_2023",
                "weather_2022",
            )
            for measure in ("Rain", "DBT_RH")
            for date_range in (
                " 20221220-20230228",
                "120230101-20230107 20221201-20230301",
                " 20230101-20230230",
                "",
            )
        ),
    ]

    def generate_cell(field, day):
        options = {
            "station_id": [*STATIONS, "", '"S,4"'],
            "date": [
                f"{day.day}/{day.month}/{day.year}",
                *map(day.strftime, DATE_FORMATS),
            ],
            "year": [day.year] * 8 + ["23", ""],
            "month": [day.month] * 8 + ["13", "001"],
            "day": [day.day] * 8 + ["0", "1-1"],
            "remarks": ['"a, ""b"", c"', "update", 'open " quote', ""],
        }.get(
            field,
            ["0", "0.0", "1.5", "1.50", "+2", "-0", "NaN", "", "1e2", ".5", "Trace"],
        )
        return rng.choice(["{}", "{}", "{}", " {} ", '" {}"']).format(
            rng.choice(options)
        )

    for path in (
        network + name
        for network in ("a/", "B/", "é/20200101-20200107/", "")
        for name in file_names
    ):
        fields = rng.sample(
            [*HEADER_ALIASES, "year", "month", "day", "remarks", "rainfall_amt_total"],
            14,
        )
        aliases = [rng.choice(HEADER_ALIASES.get(field, [field])) for field in fields]
        header = ",".join(
            rng.choice([name, f" {name.upper()} ", f'"{name[:2]} {name[2:]}"'])
            for name in aliases
        )
        if "/Temp" in path:
            fields = ["station_id", "year", "month", "day", *["measure"] * 8]
        lines = [rng.choice([header] * 8 + ["﻿" + header, ""])]
        for day in rng.choices(DAYS[135:155], k=rng.choice([0, 1, 40, 40, 40])):
            cells = [generate_cell(field, day) for field in fields]
            lines.append(
                rng.choice(
                    [",".join(cells)] * 9 + [",".join(cells[:3]), header, "", " "]
                )
            )
        for line_no, text in zip(
            sorted(rng.sample(range(-3, 10**6), len(lines))), lines
        ):
            yield path, line_no, text, datetime(2024, 1, rng.randint(1, 3))


def _generate_bulletin_lines(rng):
    pairs = [
        "27.4-0.6",
        "28.2 1.1",
        "28.2  +1.1",
        "27.40.6",
        "****.***",
        "27.44 0.6",
        "27 1",
        "",
    ]
    for path in "abc":
        for line_no in rng.sample(range(1000), 150):
            day = rng.choice(
                [f"{rng.choice(DAYS):%d%b%Y}"] * 9
                + ["31FEB2020", "6JAN2020", "06ABC2020"]
            )
            text = "     ".join(
                [rng.choice([day, day.upper()]), *rng.choices(pairs, k=4)]
            )
            yield path, line_no, " " + text[: rng.choice([99, 99, 99, 30])], datetime(
                2024, 1, rng.randint(1, 2)
            )


def generate_irregular_tables(seed):
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def generate_arrival_time():
        return datetime.combine(pick(*DAYS[::20]), datetime.min.time())

    def sample_station_days():
        return rng.sample(
            [(station, day) for station in STATIONS[:6] for day in DAYS], 500
        )

    def generate_temperature():
        return pick(None, nan, 0.0, 1.5, rng.randrange(200, 280) / 8)

    def generate_site():
        premise = pick(
            None, "HDB_RESIDENTIAL", "LANDED_RESIDENTIAL", "hdb_residential", "P" * 51
        )
        return (
            premise,
            pick(None, "A", "a ", "S" * 11),
            pick(None, *DAYS[::9]),
            pick(None, 0, 3, 2**31 - 1),
        )

    def generate_workbook():
        rows = [
            [pick(None, "n/a", " 5 ", *range(40, 400, 9)), *generate_site()]
            for _ in range(pick(0, 2, 30))
        ]
        return make_workbook(
            {"Notes": [], pick(*["Sheet1"] * 6, "x"): [SITE_HEADER, *rows, *rows[:2]]},
            pick(True, False),
        )

    def generate_layer():
        values = {
            "CASE_ID": [
                "",
                "C" * 21,
                *(f"{letter}{n}" for letter in "Cc" for n in range(20)),
            ],
            "CLUSTER_ID": CLUSTERS[1:],
            "NEA_ONSET_": ["", "20230230", "20230105", "20191231"],
            "SEROTYPE": SEROTYPES[1:],
            "RESIDENTIA": ["", "É" * 20, "R" * 21],
            "POSTAL": ["", "  012", "1.0"],
            "LOCALITY": ["", " Façade"],
            "SIZE_": ["", "  3", "-1"],
        }
        fields = rng.sample(list(values), len(values))
        records = [
            [pick(*values[field]) for field in fields] for _ in range(pick(0, 40, 40))
        ]
        return make_layer(
            {field: rng.randint(21, 140) for field in fields}, records, [2, 5]
        )[: pick(None, None, -1, -2)]

    def generate_forecast_inputs():
        for series, day in (
            (series, day) for series in range(4) for day in DAYS if day.weekday() == 0
        ):
            temperature = pick(None, nan, 0.1, 0.3, rng.random())
            days_since_switch = 7 * rng.randrange(19)
            values = (
                temperature,
                days_since_switch,
                pick(None, 0.5),
                pick(None, 0, 25, 5),
                pick(None, -1, 0, 9),
                pick(None, 0, -1, 900),
            )
            yield from [(series, day, *day.isocalendar()[:2], *values)] * pick(1, 2)

    workbook_names = ["hdb.xlsx", "rct.xlsx", "old_hdb.xlsx"]
    years = [2009, 2010, 2020, 2022, 2023]
    layer_names = [
        "DF_Cases.dbf",
        "xDF_Cases.dbf",
        "Confirmed_Cluster.dbf",
        "Cluster_Locallities_Active.dbf",
    ]
    case_ids = [
        None,
        "",
        " ",
        "C" * 21,
        *(f"{letter}{n}" for letter in "Cc" for n in range(60)),
    ]
    return {
        "weather_lines": list(_generate_weather_lines(rng)),
        "bulletin_lines": list(_generate_bulletin_lines(rng)),
        "release_workbooks": [
            (f"{office}/{name}", generate_workbook(), generate_arrival_time())
            for office in "aBcd"
            for name in workbook_names
        ],
        "case_layers": [
            (f"{office}/{name}", generate_layer(), generate_arrival_time())
            for office in "aBcde"
            for name in layer_names
        ],
        "case_reports": [
            (
                n,
                pick(*case_ids),
                pick(*CLUSTERS),
                pick(None, *DAYS[::9]),
                pick(*SEROTYPES),
                pick(None, "", "é", "é"),
            )
            + (
                pick(None, *range(9)),
                pick(None, 1, 2),
                pick(None, 1, 2),
                generate_arrival_time(),
            )
            for n in range(500)
        ],
        "rainfall": [
            (*key, pick(None, nan, 0.0, 0.0, 1.0, -1.0, 2.5), None, pick(1, 2, 3))
            for key in sample_station_days()
        ],
        "temperature": [
            (
                *key,
                generate_temperature(),
                generate_temperature(),
                generate_temperature(),
                pick(1, 2, 4),
            )
            for key in sample_station_days()
        ],
        "sea_surface": [
            (day, None, pick(None, nan, -0.5, 0.25, 1.0))
            for day in rng.sample(DAYS, 60)
        ],
        "strain_weeks": [
            (8, date(2001, 1, 1), "D1", 1, 1, 1),
            (9, None, None, None, None, None),
        ]
        + [
            (
                pick(1, 2, 5),
                pick(None, *DAYS[::3]),
                pick(None, "D0", "D1", "D1", "D2", "D9", "d2", "D12"),
            )
            + (
                pick(None, -1, *[3, 4] * 6),
                pick(None, -2, 0, 5, 7, 2**31 - 1),
                pick(None, 1),
            )
            for _ in range(500)
        ],
        "site_release": [
            (n, sector, premise, *rest)
            for n in range(60)
            for premise, sector, *rest in [generate_site()]
        ],
        "district_population": [
            (d, year, pick(None, 0, 900)) for d in (1, 2, 7) for year in years
        ],
        "forecast_inputs": list(generate_forecast_inputs()),
    }


def write_tables(spark, output_dir, tables):
    """Write every stored table to ``output_dir`` as Parquet; those missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(spark, name, tables.get(name, [])).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
