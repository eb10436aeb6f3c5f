"""Reports keep the input of one task small, so that its memory is bounded."""

from __future__ import annotations

from shoplens.operators import sales
from shoplens.session import TASK_SIZES, bound_task_sizes

from shop_builder import golden


def test_task_sizes_are_set_only_where_the_session_leaves_them_open(spark):
    session = spark.newSession()
    chosen, other = TASK_SIZES
    session.conf.set(chosen, "64m")
    bound_task_sizes(session)
    assert session.conf.get(chosen) == "64m"
    assert session.conf.get(other) == TASK_SIZES[other]


def test_return_rate_aggregates_no_lines_before_they_meet_their_orders(spark):
    plan = sales.category_return_rate(golden(spark))._jdf.queryExecution().optimizedPlan().toString()
    assert "order_item_id" not in plan.split("LogicalRDD")[0]
