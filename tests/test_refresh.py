"""A refreshed feature table equals one built anew."""

from pyspark.sql import functions as F

from weekcast.plans import refresh
from weekcast.sources.tables import Tables
from weekcast.streaming.upserts import write_batch


def test_refresh_equals_a_rebuild_and_can_be_repeated(spark, odd_dir, tmp_path):
    t, table = Tables(spark, odd_dir), str(tmp_path / "features")
    some = F.pmod(F.xxhash64("district_id"), F.lit(3)) == 0
    late = some & (F.pmod(F.xxhash64("week_start_date", "received_at"), F.lit(5)) == 0)
    write_batch(table, refresh.features_of(t, t.weekly_features.where(~F.coalesce(late, F.lit(False)))), 0)
    new = t.weekly_features.where(late)
    changes = refresh.refresh_features(t, table, new, 1).toPandas()
    assert len(changes) and set(changes.district_id) <= {r.district_id for r in new.select("district_id").distinct().collect()}

    rows = lambda df: {(r.district_id, r.week_start_date, r.feature): round(r.value, 6) for r in df.collect()}
    rebuilt = rows(refresh.features_of(t, t.weekly_features))
    assert rows(refresh.stored_features(spark, table)) == rebuilt
    # The same refresh after a stop changes nothing, and a further one finds nothing to do.
    assert refresh.refresh_features(t, table, new, 1).count() == len(changes)
    assert refresh.refresh_features(t, table, new, 2).count() == 0
    assert rows(refresh.stored_features(spark, table)) == rebuilt


def test_refresh_never_groups_the_rebuilt_features(spark, odd_dir, tmp_path, monkeypatch):
    """A grouping would hold all features of a task in memory; they go to the join as they are built."""
    t, plans = Tables(spark, odd_dir), []
    write_batch(str(tmp_path / "features"), refresh.features_of(t, t.weekly_features.limit(50)), 0)
    monkeypatch.setattr(refresh, "write_batch", lambda table, rows, number: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), write_batch(table, rows, number)))
    refresh.refresh_features(t, str(tmp_path / "features"), t.weekly_features, 1)
    assert "Join LeftOuter" in plans[0] and "Union" not in plans[0]


def test_refresh_shuffles_stored_features_once(spark, odd_dir, tmp_path, monkeypatch):
    """The shuffle by which their latest batch is found serves the join with the rebuilt ones; unaffected districts are left out before it."""
    t, table, plans = Tables(spark, odd_dir), str(tmp_path / "features"), []
    write_batch(table, refresh.features_of(t, t.weekly_features.limit(50)), 0)
    monkeypatch.setattr(refresh, "write_batch", lambda _, rows, number: (plans.append(rows._jdf.queryExecution().executedPlan().toString()), write_batch(table, rows, number)))
    monkeypatch.setattr(refresh, "features_of", lambda t, deliveries, build=refresh.features_of: build(t, deliveries).hint("merge"))
    refresh.refresh_features(t, table, t.weekly_features, 1)
    stored = plans[0][plans[0].rindex("max(struct(batch"):]
    assert "SortMergeJoin" in plans[0] and stored.index("REPARTITION_BY_COL") < stored.index("LeftSemi")
    assert "coalesce" not in "".join(line for line in plans[0].splitlines() if "Exchange hashpartitioning" in line)


def test_refresh_matches_rows_without_a_week(spark, odd_dir, tmp_path):
    """Made-up deliveries whose week is missing: their features are found again and not added twice."""
    t, table = Tables(spark, odd_dir), str(tmp_path / "features")
    t.weekly_features = t.weekly_features.withColumn("week_start_date", F.when(F.month("week_start_date") > 1, F.col("week_start_date")))
    write_batch(table, refresh.features_of(t, t.weekly_features), 0)
    assert refresh.stored_features(spark, table).where("week_start_date is null").count() > 0
    assert refresh.refresh_features(t, table, t.weekly_features, 1).count() == 0
