"""Plan properties: filters and column pruning reach the scans, no Python runs in
the jobs' plans, and results do not depend on the number of shuffle partitions."""

import pytest

from compare import rows_of
from zonal.plans import documents, epidemic, facilities, regions, salaries, shipments, zones

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas")


@pytest.fixture()
def unpublished(monkeypatch):
    """Jobs return the plan of their result, not that of reading its stored copy."""
    for module in (documents, epidemic, facilities, regions, salaries, shipments, zones):
        if hasattr(module, "publish"):
            monkeypatch.setattr(module, "publish", lambda df, *rest: df)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    shipments.monthly_dosage_smoothed, shipments.top_zip_mme_per_capita, shipments.top_buyers_by_mme_per_year,
    epidemic.cases_per_million_filled, epidemic.weekly_cases_by_continent, salaries.salary_stddev_by_dept,
    facilities.nearest_er_per_call, facilities.facility_service_summary, documents.product_total_cost,
    documents.customer_order_totals, zones.zip_adjacency_edges, zones.uncovered_zips_in_range,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_in_plan(spark, sf0001, job, unpublished):
    plan = plan_of(job(spark, sf0001))
    assert not any(n in plan for n in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_are_pruned(spark, sf0001, unpublished):
    plan = plan_of(shipments.monthly_dosage_smoothed(spark, sf0001))
    assert "ReadSchema: struct<transaction_date:string,dosage_unit:string>" in plan
    plan = plan_of(salaries.salary_population_stddev(spark, sf0001))
    assert "ReadSchema: struct<salary:double>" in plan
    plan = plan_of(facilities.er_facilities(spark, sf0001))
    assert "PushedFilters: [IsNotNull(attribute_value), EqualTo(attribute_value,Emergency Department)" in plan


def test_top_buyers_limit_before_shuffle(spark, sf0001):
    plan = plan_of(shipments.top_buyers_by_mme_per_year(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


@pytest.mark.parametrize("job", [shipments.top_buyers_by_mme_per_year, epidemic.daily_cases_smoothed,
                                 documents.order_line_totals, regions.merge_regions, zones.zone_components],
                         ids=lambda j: j.__name__)
def test_independent_of_partitioning(spark, sf0001, job):
    results = []
    for n in ("1", "13"):
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            results.append(rows_of(job(spark, sf0001)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[1]
