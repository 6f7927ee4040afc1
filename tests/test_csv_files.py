"""CSV files keep every value, and bad ones stop the load. All texts are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql.types import _parse_datatype_string

from weekcast.sources.csv_files import read_csv
from weekcast.sources.tables import SchemaMismatch

SCHEMA = "id long, name string, day date, x double, at timestamp_ntz"


def load(spark, folder, text):
    (folder / "a.csv").write_text(text, encoding="utf-8")
    return read_csv(spark, str(folder), _parse_datatype_string(SCHEMA)).collect()


def test_values_survive_whatever_the_column_order(spark, tmp_path):
    rows = load(spark, tmp_path, 'at,x,more,name,day,id\n2020-01-02T03:04:05.000006,0.1,z," a, ""b""\r\nc ",2020-02-29,1\n,,,,,\n,NaN,,"",,2\n,-Infinity,,é,,3\n')
    assert [r.name for r in rows] == [' a, "b"\r\nc ', None, "", "é"]
    assert rows[0][:1] + rows[0][2:] == (1, dt.date(2020, 2, 29), 0.1, dt.datetime(2020, 1, 2, 3, 4, 5, 6))
    assert tuple(rows[1]) == (None,) * 5 and rows[2].x != rows[2].x and rows[3].x == float("-inf")


@pytest.mark.parametrize("column, row", [("day", "1,a,2020-02-30,1,"), ("day", "1,a,2020-2-3,1,"), ("x", "1,a,2020-02-03,one,"), ("id", "1.5,a,2020-02-03,1,"),
                                         ("at", "1,a,2020-02-03,1,noon"), ("id", '"",a,2020-02-03,1,')])
def test_bad_values_stop_the_load(spark, tmp_path, column, row):
    with pytest.raises(Exception, match=f"column {column}"):
        load(spark, tmp_path, f"id,name,day,x,at\n{row}\n")


def test_missing_columns_and_short_rows_stop_the_load(spark, tmp_path):
    with pytest.raises(SchemaMismatch, match="missing columns: x, at"):
        load(spark, tmp_path, "id,name,day\n1,a,2020-02-03\n")
    with pytest.raises(Exception, match="(?i)malformed"):
        load(spark, tmp_path, "id,name,day,x,at\n1,a\n")
