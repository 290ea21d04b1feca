"""Small input tables built by the tests and written as ``<name>.parquet`` in a folder."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

LOAD_CURVE_SCHEMA = "meter_id string, ts string, quantity string, value string, step string, received_at timestamp_ntz"
CONTRACTS_SCHEMA = (
    "meter_id string, tariff string, power_kva int, p_hph int, p_hch int, p_hpb int, p_hcb int, "
    "offpeak string, updated_at timestamp_ntz"
)
RATES_SCHEMA = (
    "tariff string, family string, valid_from date, valid_to date, mgmt_eur decimal(10,4), "
    "metering_eur decimal(10,4), levy decimal(10,4), overrun_eur_h decimal(10,4), power_rate_hph decimal(10,4), "
    "power_rate_hch decimal(10,4), power_rate_hpb decimal(10,4), power_rate_hcb decimal(10,4), "
    "cents_hph decimal(10,4), cents_hch decimal(10,4), cents_hpb decimal(10,4), cents_hcb decimal(10,4)"
)

# Rates made up for the tests (not real tariffs): tariff, family, management, metering, levy,
# overrun per hour, power rates per band, energy cents per band.
TEST_RATES = [
    ("BTSUPCU", "large", "217.80", "283.27", "0.2193", "12.41", ("17.61", "16", "14", "12"), ("6.91", "4.21", "2.13", "1.52")),
    ("BTSUPLU", "large", "217.80", "283.27", "0.2193", "12.41", ("30.16", "21", "17", "13"), ("5.69", "3.47", "2.01", "1.49")),
    ("BTINFCU4", "small", "20", "25", "0.2193", "0", ("10", "10", "10", "10"), ("8", "4", "2", "1")),
    ("BTINFMU4", "small", "20", "25", "0.2193", "0", ("12", "12", "12", "12"), ("7", "3.5", "1.5", "1")),
    ("BTINFLU", "small", "20", "25", "0.2193", "0", ("90", "90", "90", "90"), ("1", "1", "1", "1")),
]


def rate_rows(valid_from=dt.date(2025, 8, 1), valid_to=dt.date(2026, 8, 1), rates=TEST_RATES):
    out = []
    for t, fam, m, c, levy, o, pr, ct in rates:
        out.append((t, fam, valid_from, valid_to, *[Decimal(x) for x in (m, c, levy, o, *pr, *ct)]))
    return out


def reading(meter, ts, watts, step="PT30M", quantity="PA", received=None):
    rx = received or dt.datetime(2025, 12, 1)
    return (meter, ts, quantity, None if watts is None else str(watts), step, rx)


def write_tables(spark, folder, load_curve=None, contracts=None, rates=None, **others):
    if load_curve is not None:
        spark.createDataFrame(load_curve, LOAD_CURVE_SCHEMA).write.parquet(f"{folder}/load_curve.parquet")
    spark.createDataFrame(contracts or [], CONTRACTS_SCHEMA).write.parquet(f"{folder}/contracts.parquet")
    spark.createDataFrame(rates if rates is not None else rate_rows(), RATES_SCHEMA).write.parquet(
        f"{folder}/tariff_rates.parquet"
    )
    for name, (rows, schema) in others.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder
