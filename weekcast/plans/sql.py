"""Building blocks for the DuckDB reference queries kept beside each job.

Each job module holds its reference SQL as a top-level constant; these helpers write
the common table expressions (latest delivery per district week, latest report per
district week) the same way for all of them. The tie-break among deliveries with the
same timestamp follows the Spark jobs: the greatest carried values win.
"""

from __future__ import annotations

from collections.abc import Sequence


def finite_sql(c: str) -> str:
    return f"CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END"


def panel_cte(cols: Sequence[str], name: str = "panel", extra: Sequence[str] = (), finite: bool = True) -> str:
    """Latest delivery per (district_id, week_start_date) of weekly_features."""
    carried = [*cols, *extra]
    order = "".join(f", {c} DESC NULLS LAST" for c in carried)
    sel = ", ".join(
        [(f"{finite_sql(c)} AS {c}" if finite else c) for c in cols] + list(extra)
    )
    sel = (", " + sel) if sel else ""
    return (
        f"{name} AS (SELECT district_id, week_start_date, received_at{sel} FROM ("
        f" SELECT *, row_number() OVER (PARTITION BY district_id, week_start_date"
        f" ORDER BY received_at DESC{order}) AS _rn FROM weekly_features) WHERE _rn = 1)"
    )


def labels_cte(name: str = "labels", drop_null: bool = False, extra: Sequence[str] = ()) -> str:
    """Latest report per (district_id, week_start_date); ties: non-NULL, then larger count."""
    ex = "".join(f", {c}" for c in extra)
    where = " AND total_cases IS NOT NULL" if drop_null else ""
    return (
        f"{name} AS (SELECT district_id, week_start_date, total_cases, reported_at{ex} FROM ("
        f" SELECT *, row_number() OVER (PARTITION BY district_id, week_start_date"
        f" ORDER BY reported_at DESC, (total_cases IS NOT NULL) DESC, total_cases DESC) AS _rn"
        f" FROM weekly_cases) WHERE _rn = 1{where})"
    )


def preset_cte(name: str = "preset", cohorts: str = "SELECT DISTINCT city FROM weekly_features") -> str:
    """Preset per city: its own row, else the row whose city is NULL."""
    return (
        f"{name} AS (SELECT c.city, coalesce(o.preset_id, d.preset_id) AS preset_id FROM ({cohorts}) c"
        f" LEFT JOIN model_presets o ON o.city = c.city"
        f" LEFT JOIN (SELECT * FROM model_presets WHERE city IS NULL) d ON TRUE),"
        f" {name}_row AS (SELECT p.city, m.* EXCLUDE (city) FROM {name} p JOIN model_presets m USING (preset_id))"
    )
