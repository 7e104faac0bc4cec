"""Tests for scratch storage location and cleanup, and for the session helpers."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from starhouse.folders import folder_exists
from starhouse.registry import JOBS
from starhouse.scratch import scratch_scope, get_shared_root, stage, temporary_folder
from starhouse.session import (
    DEFAULT_SETTINGS,
    run_concurrently,
    clone_with_max_partitions,
    get_shuffle_partitions,
    with_default_settings,
)
from starhouse.sources.parquet import read_bronze
from starhouse.warehouse.tables import SALES
from tests.support import settings


def make_stub_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_shared_root_uses_configured_checkpoint_dir():
    # The HDFS URI is a placeholder.
    session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://example/scratch/"}
    )
    assert get_shared_root(session) == "hdfs://example/scratch"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(make_stub_session(master, {}))


def test_temporary_folder_removes_only_its_own_files_on_error(spark):
    retained_df = stage(spark.range(3))
    with pytest.raises(ZeroDivisionError), temporary_folder(spark, "test") as folder:
        files = stage(spark.range(3), folder).inputFiles()
        assert all(
            folder.removeprefix("file:") in urlparse(file).path for file in files
        )
        raise ZeroDivisionError
    assert Path(folder).parent == Path(get_shared_root(spark))
    assert not folder_exists(spark, folder)
    assert retained_df.count() == 3


def test_scratch_scope_deletes_staged_data_unless_retained(spark, small_folder):
    def list_scratch_paths() -> set[Path]:
        return set(Path(get_shared_root(spark).removeprefix("file:")).iterdir())

    paths_before = list_scratch_paths()
    with scratch_scope(spark) as retain:
        for job in (
            "products_bought_together",
            "report_sales_monthly",
            "customer_running_spend",
        ):
            assert JOBS[job](spark, small_folder).count()
        retained_df = retain(stage(spark.range(3)))
    (retained_path,) = list_scratch_paths() - paths_before
    assert retained_df.count() == 3 and all(
        str(retained_path) in file for file in retained_df.inputFiles()
    )


def test_reading_source_does_not_enable_hash_joins_or_state_store(spark, small_folder):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    read_bronze(new_session, small_folder)[SALES]
    assert new_session.conf.getAll == conf_before | DEFAULT_SETTINGS


def test_session_setting_overrides_default(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == DEFAULT_SETTINGS[key]
    with settings(spark, {key: "false"}):
        assert with_default_settings(spark).conf.get(key) == "false"


def test_clone_with_max_partitions_inherits_settings_and_leaves_original_unchanged(
    spark,
):
    with settings(spark, {"spark.sql.ansi.enabled": "false"}):
        clone = clone_with_max_partitions(spark, 2)
    assert (
        get_shuffle_partitions(clone),
        clone.conf.get("spark.sql.ansi.enabled"),
    ) == (2, "false")
    assert get_shuffle_partitions(spark) == 8


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(5).count, lambda: 1]) == [5, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1, lambda: 1 // 0])
