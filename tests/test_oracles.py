"""Every job with a DuckDB statement of its result is compared with it on real tables.

The sf0.001 and sf0.01 folders are clean samples; the odd folder carries NULLs, repeated
rows and repeated keys.
"""

import os

import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck
from tests import catalog

CASES = catalog.ORACLE_CASES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, name, folder):
    job, sql, key = CASES[name]
    data_dir = os.path.join(data_root(), folder)
    assert_same(job(spark, data_dir), duck(data_dir, sql), key=key)
