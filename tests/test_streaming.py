import os
import tempfile

import pytest
from pyspark.sql import functions as F

from kestrel.operators import keyed
from kestrel.operators import readings as rd
from kestrel.plans import learning
from kestrel.plans import stations as station_plan
from kestrel.plans import streaming as plan
from kestrel.sources.tables import SCHEMAS, read_table
from kestrel.streaming import jobs, silences
from kestrel.streaming.sources import file_stream

from tests.compare import assert_same_rows, normalized


def split_table(spark, folder, name, parts):
    """Write the table as ``parts`` files, each a slice of the rows, into a
    fresh folder; returns the folder and the file paths in delivery order."""
    src = tempfile.mkdtemp(prefix=f"kestrel-{name}-")
    df = read_table(spark, folder, name).withColumn("_part", F.abs(F.xxhash64("*")) % parts)
    df.write.partitionBy("_part").parquet(f"{src}/all")
    files = []
    for p in range(parts):
        d = f"{src}/all/_part={p}"
        files += sorted(os.path.join(d, f) for f in os.listdir(d) if f.endswith(".parquet"))
    return files


def deliver(files, folder):
    """Hard-link delivered files into the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(files):
        target = os.path.join(folder, f"{i:04d}-{os.path.basename(f)}")
        if not os.path.exists(target):
            os.link(f, target)


def replay_last_batch(state):
    """Forget that the last batch was committed, as after a crash between
    writing its output and recording it; the restart runs it again."""
    commits = os.path.join(state, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


@pytest.fixture()
def stream_dirs():
    base = tempfile.mkdtemp(prefix="kestrel-stream-")
    return f"{base}/source", f"{base}/state"


def run_in_steps(spark, files, source, state, start, schema):
    """Deliver the files in three steps with restarts between, then replay
    the last batch."""
    cut = len(files) // 3
    for step in (files[:cut], files[:2 * cut], files, files):
        deliver(step, source)
        start(file_stream(spark, source, schema, max_files_per_trigger=2), state)
    replay_last_batch(state)
    start(file_stream(spark, source, schema, max_files_per_trigger=2), state)


def test_word_counts_survive_restarts_and_replays(spark, odd, stream_dirs):
    source, state = stream_dirs
    files = split_table(spark, odd, "corpus_lines", 7)

    def start(stream, st):
        return jobs.stream_word_counts(stream, st, compact_every=2)
    run_in_steps(spark, files, source, state, start, SCHEMAS["corpus_lines"])
    assert os.listdir(os.path.join(state, "snapshots"))
    assert_same_rows(jobs.current_word_counts(spark, state), odd, plan.STREAMING_WORD_COUNT_SQL)


def test_station_means_survive_restarts_and_replays(spark, odd, stream_dirs):
    source, state = stream_dirs
    files = split_table(spark, odd, "readings", 6)

    def start(stream, st):
        return jobs.stream_station_means(stream, st, compact_every=3)
    run_in_steps(spark, files, source, state, start, SCHEMAS["readings"])
    assert_same_rows(jobs.current_station_means(spark, state), odd,
                     plan.STREAMING_STATION_MEANS_SQL)


def test_ingest_drops_redeliveries_across_batches(spark, odd, stream_dirs):
    source, state = stream_dirs
    files = split_table(spark, odd, "readings", 5)
    # every file delivered twice: the second copies are verbatim re-deliveries
    run_in_steps(spark, files + files, source, state, jobs.stream_readings_ingest,
                 SCHEMAS["readings"])
    assert_same_rows(jobs.current_clean_readings(spark, state), odd,
                     plan.STREAMING_READINGS_INGEST_SQL)
    quarantined = spark.read.parquet(f"{state}/quarantine")
    assert set(r.reason for r in quarantined.select("reason").distinct().collect()) <= \
        {"missing_field", "bad_value"}


def test_stream_predictions_equal_batch_predictions(spark, sf001, stream_dirs):
    source, state = stream_dirs
    models, manifest = learning.saved_ensemble(spark, sf001)
    files = split_table(spark, sf001, "unlabeled_rows", 4)

    def start(stream, st):
        return jobs.stream_predictions(stream, models, manifest["n_features"], st)
    run_in_steps(spark, files, source, state, start, SCHEMAS["unlabeled_rows"])
    streamed = jobs.current_predictions(spark, state)
    batch = learning.ensemble_prediction(spark, sf001)
    assert normalized(streamed.collect()) == normalized(batch.collect())


def test_upsert_is_order_free_and_idempotent(spark, odd):
    valid, _ = rd.validate_readings(read_table(spark, odd, "readings"))
    obs = valid.select(*keyed.KEYS, "value_num", "received_at", "source_file")
    files = sorted(r.source_file for r in obs.select("source_file").distinct().collect())
    tables = []
    for order in (files, files[::-1]):
        path = tempfile.mkdtemp(prefix="kestrel-keyed-") + "/table"
        for name in order[:6]:
            keyed.merge_latest(obs.where(F.col("source_file") == name), path)
        keyed.merge_latest(obs.where(~F.col("source_file").isin(order[:6])), path)
        keyed.merge_latest(obs.where(F.col("source_file") == order[0]), path)
        tables.append(normalized(keyed.read_keyed(spark, path).collect()))
    assert tables[0] == tables[1]
    assert_same_rows(station_plan.readings_latest_upsert(spark, odd), odd,
                     station_plan.READINGS_LATEST_UPSERT_SQL)


def test_latest_per_key_prefers_later_then_larger(spark):
    rows = [("S", "18800101", "TMAX", 5.0, "2017-01-02 00:00:00", "a"),
            ("S", "18800101", "TMAX", 9.0, "2017-01-01 00:00:00", "b"),
            ("S", "18800101", "TMIN", 1.0, "2017-01-01 00:00:00", "a"),
            ("S", "18800101", "TMIN", 3.0, "2017-01-01 00:00:00", "b")]
    df = spark.createDataFrame(rows, "station_id string, obs_date string, element string, "
                                     "value_num double, received_at string, source_file string")
    df = df.withColumn("received_at", F.to_timestamp("received_at"))
    got = {r.element: r.value_num for r in rd.latest_per_key(df).collect()}
    assert got == {"TMAX": 5.0, "TMIN": 3.0}


def test_keyed_table_survives_compactions(spark, sf001):
    columns = list(keyed.COLUMNS)
    rows = (read_table(spark, sf001, "readings").where("element = 'TMAX'").limit(3000)
            .withColumn("value_num", F.col("value").try_cast("double"))
            .where("value_num is not null").select(*columns).persist())
    parts = [rows.where(F.abs(F.xxhash64("source_file", "obs_date")) % 7 == i) for i in range(7)]
    expected = normalized(rd.latest_per_key(rows, keyed.KEYS).select(*columns).collect())
    for order in (parts, parts[::-1]):
        table = tempfile.mkdtemp(prefix="kestrel-keyed-") + "/table"
        for part in order:
            keyed.merge_latest(part, table, max_deltas=2)
            assert keyed.read_keyed(spark, table).count() > 0
        assert normalized(keyed.read_keyed(spark, table).select(*columns).collect()) == expected


def test_streams_whose_first_batch_has_no_usable_row(spark, sf001, stream_dirs):
    source, state = stream_dirs
    good = read_table(spark, sf001, "readings").limit(50)
    bad = good.withColumn("value", F.lit("abc"))
    # A value that ends in a line separator is no number either.
    odd = good.withColumn("value", F.lit("12\u0085"))
    for i, rows in enumerate((bad, odd, good)):
        rows.coalesce(1).write.mode("append").parquet(source)
        stream = file_stream(spark, source, SCHEMAS["readings"])
        jobs.stream_readings_ingest(stream, f"{state}/ingest")
        jobs.stream_station_means(stream, f"{state}/means")
        found = jobs.current_clean_readings(spark, f"{state}/ingest").count()
        jobs.current_station_means(spark, f"{state}/means").count()
        assert (found > 0) == (i == 2)


def test_word_counts_after_blank_lines_only(spark, stream_dirs):
    source, state = stream_dirs
    lines = spark.createDataFrame([("f", 0, ""), ("f", 1, "  ")], SCHEMAS["corpus_lines"])
    lines.write.parquet(source)
    jobs.stream_word_counts(file_stream(spark, source, SCHEMAS["corpus_lines"]), state)
    assert jobs.current_word_counts(spark, state).count() == 0


def test_silences_are_reported_once_in_any_batching(spark, odd, stream_dirs):
    source, state = stream_dirs
    files = split_table(spark, odd, "readings", 5)
    run_in_steps(spark, files, source, state, silences.stream_silences, SCHEMAS["readings"])
    found = silences.current_silences(spark, state)
    assert assert_same_rows(found, odd, plan.SILENT_STATIONS_SQL) > 0
    alarms = [(r.station_id, r.last_day) for r in spark.read.parquet(f"{state}/alarms").collect()]
    assert len(alarms) == len(set(alarms)) and {(r.station_id, r.last_day) for r in found.collect()} <= set(alarms)


def test_silence_is_reported_while_it_lasts(spark, stream_dirs):
    source, state = stream_dirs

    def deliver_rows(*rows):
        table = spark.createDataFrame([(s, d, "PRCP", v) for s, d, v in rows],
                                      "station_id string, obs_date string, element string, value string")
        table.coalesce(1).write.mode("append").parquet(source)
        silences.stream_silences(file_stream(spark, source, SCHEMAS["readings"]), state)
        return sorted((r.station_id, f"{r.last_day:%m%d}", r.next_day and f"{r.next_day:%m%d}", r.days)
                      for r in silences.current_silences(spark, state).collect())

    assert silences.current_silences(spark, state).collect() == []
    assert deliver_rows(("A", "18800101", "x"), ("A", "18800230", "1")) == []
    assert deliver_rows(("A", "18800101", "1"), ("B", "18800131", "1"), ("B", "18800301", "-9999")) == []
    assert deliver_rows(("B", "18800201", "0")) == [("A", "0101", None, 31)]
    assert deliver_rows(("A", "18800401", "1")) == [("A", "0101", "0401", 91), ("B", "0201", None, 60)]
    # A late reading splits one silence and ends another.
    assert deliver_rows(("A", "18800215", "1"), ("B", "18800302", "1")) == [
        ("A", "0101", "0215", 45), ("A", "0215", "0401", 46)]
