"""Test data builders for instruments, samples, files and reports. All data is synthetic."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from noonarc.layout import CHANNELS, FAMILIES, FEATURE_NAMES, Samples
from noonarc.settings import Settings
from noonarc.sources.tables import SCHEMAS

Tables = dict[str, list[tuple]]

LOW_RATE_FRACS = np.linspace(0.25, 0.75, 41).round(6)
HIGH_RATE_FRACS = np.linspace(0.29, 0.71, 1121).round(
    6
)  # Yields just over 1000 samples in the midday window.
LOW_RATE_SETTINGS = Settings(min_ratio_samples=30, min_sky_samples=30)
DAY_SCHEMA = "site_id BIGINT, day_no BIGINT, features ARRAY<DOUBLE>"


def arrival_time(day_no: int, hours: float = 20) -> datetime:
    """Return the timestamp ``hours`` after the start of day ``day_no``."""
    return datetime(2025, 1, 1) + timedelta(days=day_no - 1, hours=hours)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table, keeping None and NaN distinct. ``schema`` is a DDL string or a table name."""
    fields = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    columns = list(zip(*rows, strict=True)) or [[]] * len(fields)
    return pa.table(
        [
            pa.array(column, field.type)
            for column, field in zip(columns, fields, strict=True)
        ],
        fields.names,
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame via ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def make_samples(spark: SparkSession, tables: Tables) -> Samples:
    """Build the three sample DataFrames from ``tables``."""
    return Samples(
        *(
            make_df(spark, family.table, tables.get(family.table, []))
            for family in FAMILIES
        )
    )


def append_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Append one Parquet file to each given table in ``data_dir``. Any other missing tables are created empty."""
    for name in SCHEMAS:
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        rows = tables.get(name, [])
        n_files = len(list(table_dir.iterdir()))
        if rows or not n_files:
            pq.write_table(
                make_arrow_table(name, rows), table_dir / f"{n_files}.parquet"
            )
    return str(data_dir)


def union_tables(*datasets: Tables) -> Tables:
    """Concatenate the rows of several datasets by table name."""
    return {
        name: [row for dataset in datasets for row in dataset.get(name, [])]
        for name in SCHEMAS
    }


def clear_sky_irradiance(
    fracs: np.ndarray, amplitude: float = 200, omega: float = 5.5, phase: float = 0.5
) -> np.ndarray:
    """Return the clear-sky diffuse irradiance at the given day fractions."""
    return amplitude * np.cos(omega * (np.asarray(fracs) - phase))


def make_diffuse_rows(
    fracs: Iterable,
    readings: Iterable,
    site_id: int = 1,
    day_no: int = 1,
    channel: int = 1,
) -> list[tuple]:
    """Build diffuse sample rows with low variability."""
    return [
        (site_id, channel, day_no, frac, 0.01, reading, arrival_time(day_no))
        for frac, reading in zip(fracs, readings, strict=True)
    ]


def make_clear_day(
    site_id: int,
    day_no: int,
    gains: Mapping[int, float] | None = None,
    clock: np.ndarray = HIGH_RATE_FRACS,
) -> Tables:
    """Build one day's three sample series. Sites share the same weather. A gain of 0 omits a channel's diffuse rows."""
    weather_rng = np.random.default_rng(abs(day_no))
    noise_rng = np.random.default_rng([site_id, abs(day_no)])
    haze = weather_rng.uniform(0.8, 1.3)
    omega = weather_rng.uniform(5.2, 6.2)
    phase = weather_rng.uniform(0.49, 0.51)
    tables: Tables = {"diffuse_samples": [], "ratio_samples": []}
    fracs = clock.tolist()
    received_at = arrival_time(day_no)
    for channel in CHANNELS:
        amplitude = (
            (gains or {}).get(channel, 1)
            * haze
            * (100 + 20 * channel + site_id)
            * noise_rng.normal(1, 0.003)
        )
        readings = clear_sky_irradiance(
            LOW_RATE_FRACS, amplitude, omega, phase
        ) + noise_rng.normal(0, 0.5, len(LOW_RATE_FRACS))
        if amplitude:
            tables["diffuse_samples"] += make_diffuse_rows(
                LOW_RATE_FRACS, readings.round(1), site_id, day_no, channel
            )
        ratios = (
            noise_rng.normal((2 + channel) / haze, 0.1 * haze, len(clock))
            .round(2)
            .tolist()
        )
        tables["ratio_samples"] += [
            (site_id, channel, day_no, *sample, 0.02, received_at)
            for sample in zip(fracs, ratios, strict=True)
        ]
    variabilities = noise_rng.uniform(0.1, 0.3 * haze, len(clock)).round(3).tolist()
    tables["sky_samples"] = [
        (site_id, day_no, *sample, received_at)
        for sample in zip(fracs, variabilities, strict=True)
    ]
    return tables


def make_low_rate_days(
    site_id: int, days: Iterable[int], gains: Mapping[int, float] | None = None
) -> Tables:
    """Build clear days with a low sampling rate that count as complete under ``LOW_RATE_SETTINGS``."""
    return union_tables(
        *(make_clear_day(site_id, day_no, gains, LOW_RATE_FRACS) for day_no in days)
    )


def make_clear_beam_rows(
    site_id: int, day_no: int, channel: int, v0: float, optical_depth: float
) -> list[tuple]:
    """Build direct-beam rows every 7.2 minutes at constant optical depth, for an equatorial site on solar time."""
    fracs = np.linspace(0.255, 0.745, 99).round(6)
    declination = np.radians(23.45 * np.sin(2 * np.pi * (284 + day_no) / 365))
    air_masses = 1 / (np.cos(declination) * np.cos(2 * np.pi * (fracs - 0.5)))
    readings = (
        v0
        * (1 + 0.033 * np.cos(2 * np.pi * day_no / 365))
        * np.exp(-optical_depth * air_masses)
    )
    return [
        (site_id, channel, day_no, *sample, 0.05, arrival_time(day_no))
        for sample in zip(fracs, readings, strict=True)
    ]


def make_feature_rows(site_id: int, days: Iterable[int]) -> list[tuple]:
    """Build complete daily feature rows from a few shared latent factors, with widely varying feature scales."""
    shared_rng = np.random.default_rng(0)
    noise_rng = np.random.default_rng(site_id)
    n_features = len(FEATURE_NAMES)
    loadings = shared_rng.normal(size=(4, n_features))
    scales = 10 ** shared_rng.uniform(-2, 2, n_features)
    return [
        (
            site_id,
            day_no,
            (
                (
                    20
                    + site_id
                    + noise_rng.normal(size=4) @ loadings
                    + noise_rng.normal(0, 0.2, n_features)
                )
                * scales
            ),
        )
        for day_no in days
    ]


def make_edge_case_fleet() -> Tables:
    """Build a small fleet with every kind of edge-case row and a fault in channel 1 of site 1 on days 70 to 74."""
    history = (*range(29, 62, 4), 30, 60, *range(64, 82, 2))
    days = [
        make_clear_day(1, day, {1: 0.7} if 70 <= day <= 74 else {}) for day in history
    ]
    days += [
        make_clear_day(2, day, {3: 1.3} if day > 61 else {})
        for day in (29, 33, 41, 49, 61, 64, 66)
    ]
    days += [make_clear_day(3, day) for day in (45, 95)]
    days += [
        make_clear_day(site, day, clock=LOW_RATE_FRACS)
        for site, day in ((4, 95), (4, 96), (5, 97), (6, 33), (7, -3))
    ]
    days += [
        make_clear_day(1, 90, {4: 0}),
        make_clear_day(1, 91, {4: 0, 5: 0}, LOW_RATE_FRACS),
        make_clear_day(8, 90, {2: 0}, LOW_RATE_FRACS),
    ]
    return union_tables(
        *days,
        _make_edge_case_samples(),
        _make_edge_case_beam(),
        _make_edge_case_reference_tables(),
        {"raw_lines": _make_malformed_lines()},
    )


def _make_edge_case_samples() -> Tables:
    late_arrival = arrival_time(400)
    edge_values = (None, nan, inf, -inf, -9999.0, 0.0, -0.0, 0.05, 1.0)
    edge_fracs = (None, nan, -9999.0, -0.0, 0.0, 0.2999, 0.3, 0.7, 0.7001, 1.0, 1.5)
    noisy = clear_sky_irradiance(LOW_RATE_FRACS) + np.random.default_rng(0).normal(
        0, 0.5, len(LOW_RATE_FRACS)
    )
    diffuse = [
        *make_diffuse_rows([0.4, 0.6], [100, 101], 4, 1),
        *make_diffuse_rows([0.5] * 10, range(10), 4, 2),
        *make_diffuse_rows([0.4, 0.6] * 5, range(10), 4, 3),
        *make_diffuse_rows(LOW_RATE_FRACS, 0 * LOW_RATE_FRACS, 4, 4),
        *make_diffuse_rows(
            LOW_RATE_FRACS, np.where(LOW_RATE_FRACS == 0.5, nan, noisy), 4, 5
        ),
        *make_diffuse_rows(LOW_RATE_FRACS, 100 + 50 * LOW_RATE_FRACS**2, 4, 6),
        *make_diffuse_rows(
            LOW_RATE_FRACS, np.where(LOW_RATE_FRACS == 0.45, 900, noisy), 4, 7
        ),
        *make_diffuse_rows(
            LOW_RATE_FRACS, np.where(abs(LOW_RATE_FRACS - 0.6) < 0.04, 180, noisy), 4, 8
        ),
        *make_diffuse_rows(
            LOW_RATE_FRACS, np.where(LOW_RATE_FRACS == 0.4, -9999, noisy), 4, 9
        ),
        *(
            row
            for channel in (-3, 0, 7, 70)
            for row in make_diffuse_rows(LOW_RATE_FRACS, noisy, 1, 64, channel)
        ),
        *make_clear_day(2, 61)["diffuse_samples"][::3],
        *(
            (5, 1, day, frac, 0.05, 10.0, late_arrival)
            for day in (None, 0)
            for frac in edge_fracs
        ),
        *(
            (5, 2, day, 0.5, var, value, late_arrival)
            for day, var in enumerate(edge_values)
            for value in edge_values
        ),
        (5, 2, 1, 0.5001, 0.2, 10.0, late_arrival),
    ]
    ratio = [
        (5, 2, 1, 0.4999, 2.0, 0.2, late_arrival),
        (2, 2, 66, 0.5, inf, 0.01, late_arrival),
        *(
            (1, channel, 64, frac, 3.0, 0.01, late_arrival)
            for channel in (0, 7)
            for frac in HIGH_RATE_FRACS
        ),
        *(
            (*row[:4], -9999.0 if row[3] > 0.69 else 4.0, 0.05, late_arrival)
            for row in make_clear_day(1, 68)["ratio_samples"][::50]
        ),
        *(
            (5, 1, day, frac, 2.0, 0.05, late_arrival)
            for day in (None, 0)
            for frac in edge_fracs
        ),
        *(
            (5, 2, day, 0.5, value, var, late_arrival)
            for day, var in enumerate(edge_values)
            for value in edge_values
        ),
    ]
    sky = [
        (3, 95, 0.5, -inf, arrival_time(95)),
        (1, 76, 0.45, 1.0, arrival_time(78, 23.99)),
        *((1, 78, 0.55, 0.2, arrival_time(81, hours)) for hours in (-0.01, 0)),
        *(
            (6, day, frac, day * frac, arrival_time(day - 1))
            for day in range(1, 6)
            for frac in LOW_RATE_FRACS
        ),
        *(
            (5, day, frac, 0.5, late_arrival)
            for day in (None, 0)
            for frac in edge_fracs
        ),
        *(
            (5, 1, 0.5, value, received_at)
            for value in edge_values
            for received_at in (arrival_time(1), late_arrival)
        ),
    ]
    return {"diffuse_samples": diffuse, "ratio_samples": ratio, "sky_samples": sky}


def _make_edge_case_beam() -> Tables:
    beam = [
        row
        for site_id in (1, 2, 3, 4, 5, 7)
        for day_no in ((10, 17, 25, 50, 60, 70) if site_id == 1 else (10,))
        for channel in (-1, 0, *CHANNELS, 7)
        for row in make_clear_beam_rows(
            site_id, day_no, channel, 1000 + day_no, 0.7 / (abs(channel) + 0.5)
        )
    ]
    edge_values = (None, nan, inf, -9999.0, 0.0, 0.03, 0.3, 500.0)
    beam += [
        (1, 2, 17, frac, value, 0.0, arrival_time(17))
        for frac in edge_values
        for value in edge_values
    ]
    beam += [
        (1, 3, day, 0.3, 400.0, value, arrival_time(17))
        for day in (None, 17, 33)
        for value in edge_values
    ]
    wavelengths = [415.0, 500.0, 615.0, 673.0, 870.0, 940.0]
    setups = [
        (1, 0.0, 15.0, 1.0, wavelengths),
        (2, 1.0, -180.0, -12.0, [500.0, 500.0, None, -9999.0]),
        (3, -9999.0, 0.0, 0.0, wavelengths),
        (4, 0.0, nan, 0.0, wavelengths),
        (5, 50.0, 0.0, 0.0, None),
    ]
    return {"beam_samples": beam, "site_setups": setups}


def _make_edge_case_reference_tables() -> Tables:
    reports = [
        (1, 1, 70, 74),
        (1, 1, 70, 74),
        (1, 1, 72, 72),
        (1, 2, 80, 64),
        (1, None, None, 90),
        (1, None, 29, 29),
        (2, 3, 62, None),
        (9, 1, 1, 100),
    ]
    return {
        "sites": [
            (1, "A", 10),
            (2, None, 10),
            (3, " C ", 10),
            (4, "D", 10),
            (5, "É", 10),
            (6, "F", None),
            (9, "", 11),
        ],
        "calendar_days": [(1, 29), (1, 29), (1, 31), (1, None), (2, 66), (9, 5)],
        "fault_reports": [
            (report_id, *report, None) for report_id, report in enumerate(reports)
        ],
    }


def _make_malformed_lines() -> list[tuple]:
    """Build deliberately malformed raw lines under both recognized and unrecognized file names."""
    numbers = [
        "7.",
        ".5",
        "+1e3",
        "-1E-2",
        " 2\t",
        "NaN",
        "-nan",
        "+Inf",
        "-INFINITY",
        "1e400",
        "-9999",
    ]
    invalid_numbers = [
        "",
        ".",
        "-",
        "1e",
        "2.5f",
        "2d",
        "0x1p3",
        "1_0",
        '"1"',
        "*******",
        "1 2",
        "٣",
        "\x0c1",
        "1\n",
        "infinit",
    ]
    days = [
        "61.0",
        "61.5",
        "6.1e1",
        "-4",
        "nan",
        "inf",
        "999999999",
        "1000000000",
        "1e9",
        "0000000061",
    ]
    texts = [
        None,
        "",
        " \t\r",
        "day,frac,var,value",
        "64",
        "64,0.5",
        "64,0.5,0.01",
        "64;0.5;0.01;200",
        ",,,",
    ]
    texts += [
        "64,0.5,0.01,200",
        "64,0.5,0.01,201\r",
        "64,0.5001,0.01,200,extra,",
        "64,1.5,0.01,200",
    ]
    texts += [
        f"66,0.{position + 10},{field},{field}"
        for position, field in enumerate(numbers + invalid_numbers)
    ]
    texts += [f"{day},0.5,0.01,200" for day in days] + days
    file_names = [
        "irradiance_data_filter1.csv",
        "direct_to_diff_data_filter6.csv",
        "variability_data.csv",
        "all_days.csv",
    ]
    file_names += [
        "irradiance_data_filter1.csv",
        "irradiance_data_filter7.csv",
        "ALL_DAYS.CSV",
        "all_days.csv.bak",
    ]
    lines = [
        (upload_id, 1, file_name, line_no, text, arrival_time(64 - upload_id))
        for upload_id, file_name in enumerate(file_names)
        for line_no, text in enumerate(texts, start=1)
    ]
    lines += [
        (20, 2, "all_days.csv", 1, "5", arrival_time(5)),
        (21, 3, "notes.txt", 1, None, arrival_time(5)),
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]
