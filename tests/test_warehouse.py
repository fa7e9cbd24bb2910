"""The bucketed layout removes the orderid shuffles and changes no answer."""

from shoplens.plans import behavior, sales
from shoplens.sources.tables import load_tables
from shoplens.sources.warehouse import write_bucketed_tables


def test_bucketed_tables_join_without_shuffle(spark, data_root, tmp_path, odd_dir):
    t = load_tables(spark, str(odd_dir), [])
    b = write_bucketed_tables(t, str(tmp_path / "wh"), buckets=4, prefix="t_")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        report = sales.customer_lifetime_summary(b)
        plan = report._jdf.queryExecution().executedPlan().toString()
        shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning(orderid" in line]
        assert shuffles == []
        assert sorted(map(tuple, report.collect())) == sorted(map(tuple, sales.customer_lifetime_summary(t).collect()))
        assert sorted(map(tuple, behavior.customer_margin(b).collect())) == \
            sorted(map(tuple, behavior.customer_margin(t).collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
