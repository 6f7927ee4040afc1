"""Tables built district by district shuffle their readings once."""

from weekcast.plans import full_features, pipelines
from weekcast.sources.tables import Tables
from weekcast.spec import READINGS


def reading_shuffles(df) -> int:
    """Exchanges of the plan that carry all readings."""
    plan = df._jdf.queryExecution().executedPlan()
    df.write.format("noop").mode("overwrite").save()
    nodes, found = [plan.initialPlan() if hasattr(plan, "initialPlan") else plan], 0
    while nodes:
        node = nodes.pop()
        width = node.output().size()
        found += node.nodeName() == "Exchange" and (width >= len(READINGS) or "struct<received_at" in node.schema().simpleString())
        nodes += [node.children().apply(k) for k in range(node.children().size())]
    return found


def test_full_feature_table_shuffles_readings_once(spark, sf_small):
    assert reading_shuffles(full_features.build_full_feature_table(spark, sf_small)) == 1


def test_sequence_dataset_shuffles_readings_by_district_only(spark, sf_small):
    plan = pipelines.build_sequence_dataset(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert dealt and not [line for line in dealt if "week_start_date" in line.split("hashpartitioning(")[1].split(")")[0]]
