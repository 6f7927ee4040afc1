"""Declared schemas of the surveillance tables and a validating reader.

Every table is read with its declared ``StructType`` so that no job depends on schema
inference. Before reading, the file schema (parquet footers only, no data) is compared
with the declaration and a missing or mistyped column fails the load with a clear error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from weekcast.spec import READINGS


class SchemaMismatch(ValueError):
    """Raised when a table lacks a declared column or stores it with another type."""


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


S, L, I, D, DT, TS, B = (
    T.StringType(),
    T.LongType(),
    T.IntegerType(),
    T.DoubleType(),
    T.DateType(),
    T.TimestampNTZType(),
    T.BooleanType(),
)

SCHEMAS: dict[str, T.StructType] = {
    "cities": _fields(
        ("city", S), ("city_name", S), ("country", S), ("latitude", D), ("longitude", D),
        ("population", L), ("climate_zone", S),
    ),
    "model_presets": _fields(
        ("preset_id", I), ("city", S), ("model_family", S), ("n_estimators", I), ("max_depth", I),
        ("learning_rate", D), ("subsample", D), ("colsample", D), ("min_child_weight", D),
        ("l2_reg", D), ("lags", T.ArrayType(I)), ("windows", T.ArrayType(I)), ("horizon", I),
        ("folds", I), ("fold_weeks", I), ("ewma_alpha", D),
    ),
    "search_space": _fields(
        ("param", S), ("kind", S), ("choices", T.ArrayType(D)), ("low", D), ("high", D), ("step", D),
    ),
    "districts": _fields(
        ("district_id", L), ("city", S), ("district_name", S), ("population", L),
        ("elevation_m", D), ("latitude", D), ("longitude", D), ("has_station", B), ("notes", S),
        ("registered_at", TS),
    ),
    "weekly_features": _fields(
        ("district_id", L), ("city", S), ("year", I), ("weekofyear", I), ("week_start_date", DT),
        *[(r, D) for r in READINGS],
        ("received_at", TS),
    ),
    "weekly_cases": _fields(
        ("district_id", L), ("city", S), ("year", I), ("weekofyear", I), ("week_start_date", DT),
        ("total_cases", I), ("reported_at", TS),
    ),
    "forecast_template": _fields(
        ("slot_id", L), ("district_id", L), ("city", S), ("year", I), ("weekofyear", I),
        ("week_start_date", DT), ("total_cases", I),
    ),
    "stored_forecasts": _fields(
        ("slot_id", L), ("district_id", L), ("year", I), ("weekofyear", I), ("week_start_date", DT),
        ("total_cases", L), ("model_name", S), ("written_at", TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_checked: set[str] = set()


def check_schema(found: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Fail when a declared column is absent or has a different type."""
    have = {f.name: f.dataType for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    wrong = [
        f"{f.name} ({have[f.name].simpleString()} instead of {f.dataType.simpleString()})"
        for f in declared.fields
        if f.name in have and have[f.name] != f.dataType
    ]
    if missing or wrong:
        parts = []
        if missing:
            parts.append("missing columns: " + ", ".join(missing))
        if wrong:
            parts.append("mistyped columns: " + ", ".join(wrong))
        raise SchemaMismatch(f"{name}: " + "; ".join(parts))


def read_table(spark: SparkSession, data_dir: str, name: str, validate: bool = True) -> DataFrame:
    """Read one table with its declared schema, validating the stored schema first."""
    path = table_path(data_dir, name)
    declared = SCHEMAS[name]
    if validate and path not in _checked:
        check_schema(spark.read.parquet(path).schema, declared, name)
        _checked.add(path)
    return spark.read.schema(declared).parquet(path)


class Tables:
    """Lazy accessor: ``Tables(spark, data_dir).weekly_features`` reads on first use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
