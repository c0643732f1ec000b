"""Tests for multi-table commits and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from shelfwork.sources.scratch import materialize, scratch_scope, get_shared_folder


def ids(df):
    return sorted(row.id for row in df.collect())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(1), "outside")
    with scratch_scope(spark):
        scoped_path = Path(
            urlparse(materialize(spark.range(1), "inside").inputFiles()[0]).path
        )
        assert scoped_path.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert not scoped_path.exists()
    assert ids(unscoped_df) == [0]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
