import pytest
from pyspark.sql import functions as F

from kestrel.operators import readings as rd
from kestrel.plans import stations as plan
from kestrel.sources.tables import read_readings

from tests.compare import assert_same_rows

ORACLES = [
    ("select_temperature_elements", plan.TEMPERATURE_ROWS_SQL),
    ("station_means", plan.STATION_MEANS_SQL),
    ("station_tmax_mean", plan.STATION_TMAX_MEAN_SQL),
    ("station_year_means", plan.STATION_YEAR_MEANS_SQL),
    ("station_series", plan.STATION_SERIES_SQL),
    ("station_extremes_top", plan.STATION_EXTREMES_TOP_SQL),
    ("readings_quality_summary", plan.READINGS_QUALITY_SUMMARY_SQL),
    ("readings_duplicate_report", plan.READINGS_DUPLICATE_REPORT_SQL),
    ("station_means_report", plan.STATION_MEANS_SQL),
    ("station_yearly_series_report", plan.STATION_SERIES_SQL),
    ("station_coverage", plan.STATION_COVERAGE_SQL),
    ("station_year_anomalies", plan.STATION_YEAR_ANOMALIES_SQL),
    ("readings_parse_validate", plan.READINGS_PARSE_VALIDATE_SQL),
    ("readings_late_restatements", plan.READINGS_LATE_RESTATEMENTS_SQL),
]


@pytest.mark.parametrize("name,sql", ORACLES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_station_queries_match_sql(spark, request, which, name, sql):
    folder = request.getfixturevalue(which)
    n = assert_same_rows(getattr(plan, name)(spark, folder), folder, sql)
    assert n > 0


SAMPLE_READINGS = [
    ("ST1", "18810101", "TMAX", "49"), ("ST1", "18800101", "TMAX", "100"),
    ("ST1", "18800102", "TMAX", "151"), ("ST1", "18800101", "TMIN", "-20"),
    ("ST1", "18800101", "PRCP", "7"), ("ST2", "18810101", "TMIN", "-5"),
    ("ST2", "18810102", "tmax", "999"), ("ST3", "18800101", "PRCP", "3"),
] + [("ST4", f"1880010{i}", "TMIN", "-86") for i in range(1, 8)] + [
    ("ST4", "18800108", "TMIN", "-87"), ("short", None, None, None),
    ("ST1", "18800103", "TMAX", "abc"), ("ST1", "18800104", "TMAX ", "7"),
]


@pytest.fixture()
def small_readings(spark):
    rows = [(s, d, e, v, None, None, None, None, "f.csv", None) for s, d, e, v in SAMPLE_READINGS]
    return spark.createDataFrame(rows, "station_id string, obs_date string, element string, "
                                       "value string, m_flag string, q_flag string, s_flag string, "
                                       "obs_time string, source_file string, received_at timestamp")


def test_validation_partitions_input(small_readings):
    valid, bad = rd.validate_readings(small_readings)
    assert valid.count() + bad.count() == small_readings.count()
    reasons = {r.station_id: r.reason for r in bad.collect()}
    assert reasons == {"short": "missing_field", "ST1": "bad_value"}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_quantiles_within_rank_bounds(spark, request, which):
    from bisect import bisect_left, bisect_right
    from collections import defaultdict

    from tests.compare import duckdb_rows
    folder = request.getfixturevalue(which)
    values = defaultdict(list)
    for station, value in duckdb_rows(folder, f"SELECT station_id, value FROM ({plan.TEMPERATURE_ROWS_SQL}) t "
                                              "WHERE element = 'TMAX'"):
        values[station].append(value)
    got = plan.approx_station_tmax_quantiles(spark, folder).collect()
    assert {r.station_id for r in got} == set(values)
    for r in got:
        vs = sorted(values[r.station_id])
        n = len(vs)
        assert r.n == n
        for q, v in ((0.1, r.tmax_p10), (0.5, r.tmax_p50), (0.9, r.tmax_p90)):
            lo, hi = bisect_left(vs, v) + 1, bisect_right(vs, v)
            assert lo <= hi, "value not among the station's values"
            slack = 0.01 * n + 1
            assert lo <= q * n + slack and hi >= q * n - slack


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_sorted_layout_in_written_files(spark, request, which):
    import pyarrow.parquet as pq
    folder = request.getfixturevalue(which)
    out = plan.readings_sorted_by_station_year(spark, folder)
    home = {}
    total = 0
    for path in out.inputFiles():
        table = pq.read_table(path.replace("file://", "").replace("file:", ""))
        stations, years = table.column("station_id").to_pylist(), table.column("year").to_pylist()
        total += len(stations)
        for i, s in enumerate(stations):
            if s in home:
                assert home[s] == path and stations[i - 1] == s, "station split or not contiguous"
                assert years[i - 1] <= years[i]
            home[s] = path
    from tests.compare import duckdb_rows
    assert total == duckdb_rows(folder, f"SELECT count(*) FROM ({plan.TEMPERATURE_ROWS_SQL}) t")[0][0]


def test_distinct_readings_are_dealt_out_before_they_are_counted(spark, sf001):
    report = rd.duplicate_report(read_readings(spark, sf001))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("HashAggregate") < plan.rindex("REPARTITION_BY_COL")
