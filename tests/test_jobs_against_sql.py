"""Jobs on the sf0.01 tables against DuckDB statements of their results."""

import os

import pytest

from marketlake.plans import candle_jobs

from .helpers import duck


def test_duplicate_audit(spark, sf001):
    expected = duck(sf001).execute(candle_jobs.DUPLICATE_AUDIT_SQL).df()
    got = candle_jobs.duplicate_audit(spark, sf001)
    assert got.count() == len(expected)
