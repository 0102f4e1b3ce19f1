"""Physical-plan properties the jobs rely on at scale."""

import re

from pyspark.sql import functions as F

from estatelens import catalog
from estatelens.operators import quantiles, reports


def executed(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def shuffle_stages(plan: str) -> int:
    """Distinct shuffle stages of an executed adaptive plan (cached sub-plans print twice)."""
    return len(set(re.findall(r"ShuffleQueryStage (\d+)", plan)))


def no_python(plan: str) -> bool:
    return not any(n in plan for n in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas",
                                       "FlatMapGroupsInPandas"))


def test_four_reports_one_scan_one_exchange(spark, small_dir):
    lines = catalog.load_sale_feed(spark, small_dir)
    together = reports.all_reports(lines)["price_stats_by_zipcode"]
    plan = together._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Expand" in plan
    physical = executed(together)
    assert shuffle_stages(physical) == 1 and no_python(physical)


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = catalog.monthly_sales_by_zipcode(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,date:string,price:string,zipcode:string>" in plan
    plan = catalog.sale_row_count(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string>" in plan


def test_top_k_takes_ordered_without_global_sort(spark, small_dir):
    plan = catalog.top_priced_sales(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_corrections_aggregate_partially_before_the_shuffle(spark, small_dir):
    plan = executed(catalog.corrected_sales(spark, small_dir))
    assert "partial_max" in plan and shuffle_stages(plan) == 1 and no_python(plan)


def test_quantile_brackets_are_broadcast_not_the_data_shuffled(spark):
    rows = [("hot" if i % 3 == 0 else f"k{i % 7}", float(i % 101)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v double")
    out = quantiles.exact_quantiles(df, ["k"], "v", [0.5], ["m"], "n")
    assert out.count() == 8
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and no_python(plan)


def test_no_python_evaluation_in_any_catalog_query(spark, small_dir):
    for fn in (catalog.load_sale_feed, catalog.sale_feed_profile, catalog.dedupe_sale_lines,
               catalog.latest_sale_per_house, catalog.feature_matrix, catalog.scale_features,
               catalog.predict_sale_prices):
        plan = fn(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
        assert no_python(plan), fn.__name__


def test_model_fit_is_a_bounded_aggregate(spark, small_dir):
    scaled = catalog.scale_features(spark, small_dir).where(~F.col("is_test"))
    agg = scaled.agg(*[F.sum(F.col(c) * F.col("price")) for c in ("bedrooms", "grade")])
    plan = executed(agg)
    assert "partial_sum" in plan and no_python(plan)
