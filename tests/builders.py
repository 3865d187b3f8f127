"""Small hand-built tables for tests (all names and values are made up)."""

from __future__ import annotations

import datetime as dt

from gridstats.schema import JOB_RUNS, LANDED_LINES, POINTS, READINGS

T0 = dt.datetime(2025, 1, 1)


def reading(time, country="Valtoria", co2=100.0, cfe=50.0, zone="VT-00001", source="landing/a.csv", line=None, ingested=T0, estimated=False):
    reading.counter += 1
    return (time, country, "Zone", zone, co2, co2, cfe, cfe, "src", estimated, None, source, line or reading.counter, ingested)


reading.counter = 0


def readings(spark, rows):
    return spark.createDataFrame(rows, READINGS)


def lines(spark, rows):
    return spark.createDataFrame(rows, LANDED_LINES)


def points(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def runs(spark, rows):
    return spark.createDataFrame(rows, JOB_RUNS)
