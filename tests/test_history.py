"""The history of readings: against SQL, and read as of past instants."""

import datetime

import pytest

from kestrel.operators import keyed, readings as rd
from kestrel.plans import stations
from kestrel.sources.tables import read_readings
from tests.compare import assert_same_rows, normalized


def test_history_equals_sql(spark, odd):
    assert assert_same_rows(stations.readings_history(spark, odd), odd, stations.READINGS_HISTORY_SQL) > 0


def test_past_states_equal_merges_of_what_had_arrived(spark, odd):
    history = stations.readings_history(spark, odd).cache()
    valid, _ = rd.validate_readings(read_readings(spark, odd))
    arrivals = sorted(r[0] for r in valid.select("received_at").distinct().collect() if r[0])
    for at in (arrivals[0] - datetime.timedelta(1), arrivals[0], arrivals[len(arrivals) // 2], arrivals[-1]):
        then = rd.latest_per_key(valid.where(valid.received_at <= at))
        columns = ["station_id", "obs_date", "element", "value_num", "source_file"]
        assert normalized(keyed.as_of(history, at).select(columns).collect()) == normalized(then.select(columns).collect())


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 0, 1, 0)])
def test_late_files_start_versions_between_known_ones(spark, scratch, order):
    day = [datetime.datetime(2000, 1, d) for d in range(1, 5)]
    files = [[("s", "d", "e", 1.0, day[0], "a"), ("s", "d", "e", 2.0, day[3], "a")],
             [("s", "d", "e", 5.0, day[1], "b"), ("s", "d", "e", 5.0, day[1], "c"), ("s", "d", "e", 4.0, day[1], "d")],
             [("s", "d", "e", 5.0, day[2], "b")]]
    for i in order:
        keyed.merge_latest(spark.createDataFrame(files[i], keyed.SCHEMA), f"{scratch}/t", max_deltas=2, keys=keyed.VERSION_KEYS)
    found = keyed.read_history(spark, f"{scratch}/t").orderBy("valid_from").collect()
    assert [tuple(r)[3:] for r in found] == [(1.0, "a", day[0], day[1]), (5.0, "c", day[1], day[2]),
                                            (5.0, "b", day[2], day[3]), (2.0, "a", day[3], None)]
