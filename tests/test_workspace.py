from types import SimpleNamespace

import pytest

from lintel import workspace
from lintel.sources import files
from tests.support import collect_sorted_tuples


def test_intermediate_results_use_configured_checkpoint_dir(spark, folder):
    stub_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{folder}/"}, sparkContext=spark.sparkContext
    )
    assert workspace.get_checkpoint_dir(stub_session) == folder
    materialized_df = workspace.materialize(spark.range(2))
    assert all(
        workspace.get_checkpoint_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
    assert collect_sorted_tuples(materialized_df) == [(0,), (1,)]


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(
            SimpleNamespace(conf={}, sparkContext=cluster_context)
        )


def test_cached_unpersists_when_outermost_context_exits(spark):
    with workspace.cached(spark.range(7)) as df:
        with workspace.cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_map_concurrently_preserves_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "pricing")
    results = workspace.map_concurrently(
        spark, lambda n: (n, sc.getLocalProperty("team")), range(20)
    )
    sc.setLocalProperty("team", None)
    assert results == [(n, "pricing") for n in range(20)]


def test_scratch_scope_deletes_dirs_created_in_scope_on_any_thread(spark):
    unscoped_dir = workspace.create_scratch_dir(spark)
    with workspace.scratch_scope():
        (scoped_dir,) = workspace.run_concurrently(
            spark, lambda: workspace.create_scratch_dir(spark)
        )
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, unscoped_dir) and not files.exists(spark, scoped_dir)
