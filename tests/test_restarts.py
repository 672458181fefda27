"""Test that stored tables, stages and runs tolerate simulated failures, reruns and corruption."""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest

from broadsheet import cli, session
from broadsheet.operators import run_metrics
from broadsheet.plans.maintenance import stores
from broadsheet.plans.preparation import dataset
from broadsheet.plans.preparation.jobs import export_tables
from broadsheet.sources.bundles import BundleStore, InvalidBundleError
from broadsheet.sources.tables import read_table
from broadsheet.sources.versioned import VersionedTable
from tests import small_tables
from tests.comparison import assert_same_rows
from tests.small_tables import (
    make_article,
    time_at,
    make_dataframe,
    history,
    number_records,
    view,
)


def collect_sorted_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_upserts_are_idempotent_and_atomic(spark, tmp_path):
    def make_batch(*keys: int, value: str):
        return spark.range(min(keys), max(keys) + 1).selectExpr(
            "id AS key", f"{value} AS value"
        )

    table = VersionedTable(spark, str(tmp_path), key=["key"], max_parts=2)
    table.add(make_batch(1, 2, value="'first'"), "one").add(
        make_batch(2, 3, value="'second'"), "two"
    )
    with pytest.raises(Exception, match="stopped"):
        table.add(make_batch(1, value="string(raise_error('stopped'))"), "three")
    table.add(make_batch(1, 2, value="'first'"), "one")
    assert collect_sorted_tuples(table.read()) == [
        (1, "first"),
        (2, "second"),
        (3, "second"),
    ]

    table.add(make_batch(1, value="'third'"), "three").add(
        make_batch(1, value="'again'"), "one"
    )
    assert table.versions()[-1].whole
    reopened = VersionedTable(spark, str(tmp_path), key=["key"])
    assert collect_sorted_tuples(reopened.read()) == [
        (1, "third"),
        (2, "second"),
        (3, "second"),
    ]


def test_late_batch_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    def make_counts(*days: int):
        return spark.sql(
            f"SELECT explode(array({', '.join(map(str, days))})) AS day, 1L AS n"
        )

    table = VersionedTable(
        spark, str(tmp_path), ["day"], partition_by="day", max_parts=2
    )
    table.add(make_counts(1, 2, 3)).add(make_counts(3).limit(0))
    unaffected_files = set(table.read(make_counts(1, 3)).inputFiles())
    for _ in range(2):
        merged_df = table.with_stored(make_counts(2))
        assert {Path(file).parent.name for file in merged_df.inputFiles()} == {
            "_part=2"
        }
        table.add(merged_df.groupBy("day").sum("n").toDF("day", "n"))
    reloaded_df = VersionedTable(spark, str(tmp_path), ["day"]).read()
    assert collect_sorted_tuples(reloaded_df) == [(1, 1), (2, 3), (3, 1)]
    assert (
        unaffected_files < set(reloaded_df.inputFiles())
        and len(reloaded_df.inputFiles()) == 3
    )


def test_log_compaction_preserves_batch_labels(spark, tmp_path):
    log = VersionedTable(spark, str(tmp_path), max_parts=2)
    for n in [*range(10), 0, 4, 9]:
        log.add(spark.range(n, n + 1, numPartitions=1), f"batch_{n}")
    reopened = VersionedTable(spark, str(tmp_path))
    assert (
        collect_sorted_tuples(reopened.read()) == [(n,) for n in range(10)]
        and len(reopened.versions()) == 2
    )
    assert collect_sorted_tuples(reopened.read_label("batch_4")) == [(4,)]


def test_only_complete_bundles_are_published(spark, tmp_path):
    def fail_validation(tables):
        raise ValueError("not good enough")

    store = BundleStore(spark, str(tmp_path))
    with pytest.raises(InvalidBundleError):
        store.load()
    store.save({"ids": spark.range(1)}, {})
    second_bundle = store.save({"ids": spark.range(2)}, {})
    with pytest.raises(ValueError):
        store.save({"ids": spark.range(3)}, fail_validation)
    assert store.stages() == {1: "archived", 2: "current"}
    assert (
        store.load().tables["ids"].count() == 2
        and store.load(1).tables["ids"].count() == 1
    )

    next(Path(second_bundle.path).glob("ids/part-*")).write_bytes(b"")
    with pytest.raises(InvalidBundleError):
        store.load()


def test_dataset_is_reused_only_if_valid(spark, folders, tmp_path):
    patterns = export_tables(spark, ["reading_histories", "articles"], folders["odd"])
    first_run = dataset.reuse_or_rebuild(spark, *patterns, str(tmp_path))
    mtimes = snapshot_mtimes(tmp_path)
    second_run = dataset.reuse_or_rebuild(
        spark, "no raw files", "no raw files", str(tmp_path)
    )
    assert (first_run.action, second_run.action) == (
        "rebuilt",
        "reused",
    ) and snapshot_mtimes(tmp_path) == mtimes

    (Path(first_run.bundle.path) / "histories" / "_SUCCESS").unlink()
    third_run = dataset.reuse_or_rebuild(spark, *patterns, str(tmp_path))
    assert third_run.action == "rebuilt"
    assert third_run.bundle.metadata["counts"] == first_run.bundle.metadata["counts"]


def test_redelivered_file_adds_only_new_records(spark, tmp_path, monkeypatch):
    records = number_records(
        [
            make_article("a", time_at()),
            make_article("b", None),
            make_article("a", time_at()),
            make_article("c", time_at()),
        ]
    )
    interrupted_store = stores.CurrentArticles(spark, str(tmp_path))
    monkeypatch.setattr(interrupted_store.table, "add", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        interrupted_store.merge(make_dataframe(spark, "articles", records[:2]))
    resumed_store = stores.CurrentArticles(spark, str(tmp_path))
    merged_df = resumed_store.merge(make_dataframe(spark, "articles", records))
    assert collect_sorted_tuples(
        merged_df.select("page", "record_id", "n_records")
    ) == [("a", 3, 2), ("c", 4, 1)]
    assert collect_sorted_tuples(resumed_store.rejects.read().select("page")) == [
        ("b",)
    ]


def test_cache_refresh_adds_newly_frequent_caller(spark, folders, tmp_path):
    refresh = cli.TABLE_JOBS["refresh_cached_lists"]
    tables = small_tables.make_edge_case_rows()
    tables["api_requests"] = tables["api_requests"][:9]
    initial_df = refresh(
        spark, small_tables.write(tmp_path / "early", tables), f"{tmp_path}/out"
    )
    assert initial_df.where("user_id = 'cut'").count() == 0
    refreshed_df = refresh(spark, folders["odd"], f"{tmp_path}/out")
    assert refreshed_df.where("user_id = 'cut'").count() == 5


def test_file_merges_are_order_independent_and_idempotent(spark, tmp_path):
    edits = [
        make_article("a", time_at(), "first"),
        make_article(" a", time_at(), "edit"),
        make_article("a", None, "bad"),
    ]
    article_store = stores.CurrentArticles(spark, str(tmp_path))
    merged_df = article_store.merge_files(
        make_dataframe(spark, "articles", number_records(edits, 1)), [3, 2, 1, 2]
    )
    actual_df = merged_df.select("page", "title", "first_file_no", "n_records")
    assert collect_sorted_tuples(actual_df) == [("a", "edit", 1, 2)]
    assert collect_sorted_tuples(
        article_store.rejects.read().select("title", "reason")
    ) == [("bad", "no_date")]

    records = [
        history("u", ["a"]),
        history("u", [" b", None, "b"]),
        history("u", "[c]"),
    ]
    history_store = stores.CurrentHistories(spark, str(tmp_path))
    merged_df = history_store.merge_files(
        make_dataframe(spark, "reading_histories", number_records(records, 1)),
        [2, 3, 1],
    )
    assert collect_sorted_tuples(merged_df.select("user_id", "pages", "n_records")) == [
        ("u", ["b", "b"], 2)
    ]
    assert collect_sorted_tuples(
        history_store.rejects.read().select("history", "reason")
    ) == [("[c]", "malformed")]


def test_views_are_deduplicated_across_batches_and_restarts(
    spark, tmp_path, monkeypatch
):
    def make_batch(*view_ids: int):
        return make_dataframe(
            spark, "page_views", [view(n, "u", "a", time_at(hours=n)) for n in view_ids]
        )

    pair_df = spark.sql("SELECT 'u' AS user_id, 'a' AS page")
    interrupted_store = stores.LiveReads(spark, str(tmp_path))
    interrupted_store.start(pair_df)
    monkeypatch.setattr(interrupted_store, "catch_up", lambda: None)
    interrupted_store.merge(make_batch(2, 3, 3), pair_df)

    resumed_store = stores.LiveReads(spark, str(tmp_path))
    resumed_store.merge(make_batch(1, 3, 4), pair_df)
    resumed_store.merge(make_batch(2, 3), pair_df)
    assert collect_sorted_tuples(resumed_store.table.read().drop("last_viewed_at")) == [
        ("u", "a", True, 4)
    ]


@pytest.mark.parametrize(
    "job", ["extend_user_index", "refresh_cached_lists", "upsert_articles"]
)
def test_job_is_idempotent(spark, folders, tmp_path, job):
    first_result = cli.TABLE_JOBS[job](spark, folders["odd"], str(tmp_path)).toArrow()
    assert_same_rows(
        cli.TABLE_JOBS[job](spark, folders["odd"], str(tmp_path)).toArrow(),
        first_result,
    )


def test_rerun_does_not_duplicate_metrics(spark, folders, tmp_path, caplog):
    for _ in range(2):
        latest_metrics = cli.TABLE_JOBS["log_run_metrics"](
            spark, folders["odd"], str(tmp_path)
        ).toPandas()
    assert (
        VersionedTable(spark, f"{tmp_path}/metrics").read().count()
        == latest_metrics.n_numeric.sum()
    )
    assert f"Skipped {latest_metrics.n_skipped.sum()} metric values" in caplog.text
    lines = "".join(
        path.read_text() for path in tmp_path.glob("latest_metrics/*/*.json")
    )
    assert '{"run_id":"messy","metrics":{"loss":2.0}}' in lines


def test_incremental_metrics_load_preserves_earlier_runs(spark, tmp_path):
    for run_id in ("r1", "r2"):
        metric_row = {
            "run_id": run_id,
            "logged_at": time_at(),
            "metric_name": "loss",
            "metric_text": "1",
        }
        data_dir = small_tables.write(tmp_path / run_id, {"run_metrics": [metric_row]})
        cli.TABLE_JOBS["log_run_metrics"](spark, data_dir, f"{tmp_path}/out")
    latest_metrics = VersionedTable(
        spark, f"{tmp_path}/out/latest_metrics", file_format="json"
    )
    assert collect_sorted_tuples(latest_metrics.read()) == [
        ("r1", {"loss": 1.0}),
        ("r2", {"loss": 1.0}),
    ]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
