"""Panel description shared by the operators."""

from __future__ import annotations

from dataclasses import dataclass, field

# The 20 weekly readings of the surveillance feed, in table order.
READINGS = [
    "ndvi_ne",
    "ndvi_nw",
    "ndvi_se",
    "ndvi_sw",
    "precipitation_amt_mm",
    "reanalysis_air_temp_k",
    "reanalysis_avg_temp_k",
    "reanalysis_dew_point_temp_k",
    "reanalysis_max_air_temp_k",
    "reanalysis_min_air_temp_k",
    "reanalysis_precip_amt_kg_per_m2",
    "reanalysis_relative_humidity_percent",
    "reanalysis_sat_precip_amt_mm",
    "reanalysis_specific_humidity_g_per_kg",
    "reanalysis_tdtr_k",
    "station_avg_temp_c",
    "station_diur_temp_rng_c",
    "station_max_temp_c",
    "station_min_temp_c",
    "station_precip_mm",
]

# A week of one district is identified by these two columns; (year, weekofyear) can repeat.
KEY = ["district_id", "week_start_date"]

# Default cut between training and later rows used by the per-series jobs.
TRAIN_CUTOFF = "2020-01-01"


@dataclass(frozen=True)
class PanelSpec:
    """Names the series key columns, the time column and the target of a panel.

    Operators never hard-code a column name; they read it from the spec, so the same
    code serves any keyed weekly (or other regular) panel.
    """

    keys: tuple[str, ...] = ("district_id",)
    time: str = "week_start_date"
    target: str = "total_cases"
    cohort: str = "city"
    extra: dict = field(default_factory=dict)

    @property
    def row_key(self) -> list[str]:
        return [*self.keys, self.time]


DEFAULT_SPEC = PanelSpec()
