"""Sources and sinks: declared-schema reads, CSV missing tokens, first existing path,
and an exact write/read round trip."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import types as T
from ridewise.sources.tables import SCHEMAS, read_table


def test_declared_schemas_match_the_tables(spark, sf001):
    for name, schema in SCHEMAS.items():
        df = read_table(spark, sf001, name)
        assert df.schema == schema
        assert df.limit(1).count() == 1
