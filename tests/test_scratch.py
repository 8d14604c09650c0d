from types import SimpleNamespace

import pytest

from riskgrove.sources.files import exists
from riskgrove.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    scratch_path,
    scratch_scope,
)


def make_stub_session(spark, conf, master):
    """Return a stub SparkSession with the given configuration and master."""
    real_context = spark.sparkContext
    stub_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        _jvm=real_context._jvm,
        _jsc=real_context._jsc,
    )
    return SimpleNamespace(conf=conf, sparkContext=stub_context)


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, {CHECKPOINT_SETTING: str(tmp_path)}, "yarn"
    )
    assert scratch_path(cluster_session, "rows").startswith(f"{tmp_path}/")


def test_scratch_path_raises_on_cluster_without_checkpoint_dir(spark):
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        scratch_path(make_stub_session(spark, {}, "yarn"), "rows")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = materialize(spark.range(5)).inputFiles()
        assert all(exists(spark, path) for path in scoped_files)
    assert scoped_files and not any(exists(spark, path) for path in scoped_files)
    assert unscoped_df.count() == 3
