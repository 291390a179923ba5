"""The physical plans have the shape the jobs are designed for."""

import re

from kestrel.plans import stations, words


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_station_means_prunes_pushes_and_combines(spark, sf001):
    plan = plan_text(stations.station_means(spark, sf001))
    assert "PushedFilters: [In(element, [TMAX,TMIN])]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert schema == "station_id:string,element:string,value:string"
    assert "partial_avg" in plan
    # one exchange, after the partial aggregate
    assert plan.count("Exchange hashpartitioning") == 1


def test_top_k_numbers_only_the_top_rows(spark, sf001):
    plan = plan_text(words.top_words(spark, sf001))
    assert "TakeOrderedAndProject(limit=100" in plan
    window_at = plan.index("Window [row_number()")
    assert window_at < plan.index("TakeOrderedAndProject")
    assert "partial_count" in plan


def test_no_python_in_relational_jobs(spark, sf001):
    for df in (stations.station_means(spark, sf001), stations.station_series(spark, sf001),
               stations.readings_quality_summary(spark, sf001), words.word_count(spark, sf001)):
        plan = plan_text(df)
        for node in ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas",
                     "FlatMapGroupsInPandas"):
            assert node not in plan
        df.collect()
        final = plan_text(df)
        assert "isFinalPlan=true" in final and "*(" in final  # whole-stage code generation
