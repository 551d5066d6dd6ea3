"""Registry changes and deletions that every later query of the session sees."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from regstack.plans import analytics
from regstack.sources.store import SETTING, Store, change


@pytest.fixture
def store(spark, tmp_path):
    spark.conf.set(SETTING, f"file://{tmp_path}/store")
    yield Store(spark, f"file://{tmp_path}/store")
    spark.conf.unset(SETTING)


def latest(spark, tables, name):
    return next((r for r in analytics.list_models(spark, tables).collect() if r.name == name), None)


def test_each_step_sees_the_one_before(spark, tiny, store):
    first, second = (analytics.register_best(spark, tiny).first() for _ in range(2))
    assert second.version == first.version + 1 and second.run_id == first.run_id
    model = latest(spark, tiny, second.name)
    assert (model.latest_version, model.latest_stage, model.latest_run_id) == (second.version, "None", second.run_id)
    moved = analytics.transition_stage(spark, tiny, second.name, second.version, "Production").collect()
    assert {r.version: r.current_stage for r in moved}[second.version] == "Production"
    assert latest(spark, tiny, second.name).latest_stage == "Production"
    promoted = {r.version: r.current_stage for r in analytics.promote_best_model(spark, tiny).collect()}
    assert promoted[second.version + 1] == "Production" and promoted[second.version] == "Archived"
    assert latest(spark, tiny, second.name).latest_version == second.version + 1
    gone = {r.run_id for r in analytics.prune_runs(spark, tiny, 1, dry_run=False).collect()}
    assert gone and not gone & {r.run_id for r in analytics.leaderboard(spark, tiny).collect()}
    assert analytics.prune_runs(spark, tiny, 1).isEmpty() and store.head() == 5
    assert analytics.experiment_summary(spark, tiny).agg(F.max("total_runs")).first()[0] == 1


def test_changes_without_a_store_stay_apart(spark, tiny):
    before = analytics.register_best(spark, tiny).first()
    assert analytics.register_best(spark, tiny).first() == before


def test_two_writers_cannot_take_one_version(spark, tiny, store):
    with ThreadPoolExecutor(4) as pool:
        versions = [r.version for r in pool.map(lambda _: analytics.register_best(spark, tiny).first(), range(4))]
    assert len(set(versions)) == 4 and max(versions) - min(versions) == 3
    rows = change(spark.range(1), "model", name=F.lit("late"))
    rows.write.parquet(f"{store.folder}/changes/commit=c-late")
    assert not store._publish(store.head(), "c-late") and latest(spark, tiny, "late") is None


def test_release_cycle(spark, tiny, store):
    first, second = ({r.experiment: r for r in analytics.release_cycle(spark, tiny, 2).collect()} for _ in range(2))
    runs = spark.read.parquet(f"{tiny}/runs.parquet")
    total = {r.experiment: r["count"] for r in runs.groupBy("experiment").count().collect()}
    assert {e: r.n_kept + r.n_deleted for e, r in first.items()} == total and any(r.n_deleted for r in first.values())
    for name, row in second.items():
        assert row.run_id == first[name].run_id and row.n_deleted == 0 and row.n_kept == first[name].n_kept
        assert (row.version, row.n_archived) == ((first[name].version + 1, 1) if row.run_id else (None, 0))
    assert latest(spark, tiny, next(e for e, r in second.items() if r.run_id)).latest_stage == "Production"
