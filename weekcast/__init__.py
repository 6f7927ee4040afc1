"""weekcast: analyse and forecast many weekly time series at once on Spark.

The library works on keyed weekly panels (one row per series and week). It cleans raw
deliveries, profiles the panel, builds lag, rolling, calendar and signal features, scales
and splits rows in time order, fits and tunes models per cohort of series, and writes
whole-number forecasts onto a required set of keys. Everything is expressed with the
DataFrame API so that the work stays distributed.
"""

from weekcast.spec import PanelSpec, READINGS, KEY

__all__ = ["PanelSpec", "READINGS", "KEY"]
