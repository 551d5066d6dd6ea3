"""Streaming jobs: a stop and restart gives the same result as one batch."""

import pytest

from regstack import streaming
from regstack.streaming import snapshot
from tests import oracle


def _split_into_files(spark, src, dst, parts=4):
    df = spark.read.parquet(src)
    for i in range(parts):
        df.where(f"pmod(hash(*), {parts}) = {i}").write.parquet(f"{dst}/part{i}")
    return f"{dst}"


@pytest.mark.parametrize("job,table,sql", [
    (streaming.run_log_sync, "run_log", streaming.RUN_LOG_SYNC_SQL),
    (streaming.stream_task_state, "task_events", streaming.STREAM_TASK_STATE_SQL),
    (streaming.stream_prediction_metrics, "predictions", streaming.STREAM_PREDICTION_METRICS_SQL),
])
def test_restart_gives_batch_result(spark, odd, tmp_path, job, table, sql):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    df = spark.read.parquet(f"{odd}/{table}.parquet")
    for i in range(3):
        df.where(f"pmod(hash(*), 3) = {i}").coalesce(1).write.parquet(str(inbox / f"part{i}"))
    # The stream watches one folder of files; gather the parts into it.
    flat = tmp_path / "flat"
    flat.mkdir()
    n = 0
    for p in sorted(inbox.rglob("*.parquet")):
        (flat / f"f{n}.parquet").write_bytes(p.read_bytes())
        n += 1
    out = str(tmp_path / "out")
    job(spark, odd, out_dir=out, source=str(flat), max_files_per_trigger=1, max_batches=1)
    got = oracle.spark_rows(job(spark, odd, out_dir=out, source=str(flat), max_files_per_trigger=1))
    want = oracle.duck_rows(oracle.duck(odd), sql)
    assert oracle.same_rows(got, want), oracle.diff(got, want)


def test_sink_keeps_the_latest_row_of_each_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(snapshot, "COMPACT_AFTER", 3)
    folder = f"file://{tmp_path}/state"
    sink, want = snapshot.SnapshotSink(folder, ["k", "part"]), {}
    assert sink.read(spark) is None
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 5, 6):
        rows = {(k, None): batch_id * 10 + k for k in (batch_id, batch_id + 1, 0)}
        sink(spark.createDataFrame([(*k, v) for k, v in rows.items()], "k long, part string, v long"), batch_id)
        want |= rows
        assert {(r.k, r.part): r.v for r in sink.read(spark).collect()} == want


def test_sink_stops_when_its_state_cannot_be_read(spark, tmp_path):
    sink = snapshot.SnapshotSink(f"file://{tmp_path}/state", ["k"])
    sink(spark.range(3).withColumnRenamed("id", "k"), 0)
    # A damaged commit file, made up for the test.
    damaged = tmp_path / "state" / "_commits" / "part-damaged.parquet"
    damaged.write_bytes(b"not a table")
    with pytest.raises(Exception):
        sink(spark.range(1).withColumnRenamed("id", "k"), 1)
    damaged.write_bytes(next(f for f in damaged.parent.glob("part-*.parquet") if f != damaged).read_bytes())
    assert sink.read(spark).count() == 3
