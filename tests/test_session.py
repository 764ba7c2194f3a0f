"""Test that intermediate results are written to the cluster's shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from clickmill.session import materialize, get_shared_folder, snapshot


@pytest.mark.parametrize("keep", [materialize, snapshot])
def test_writes_intermediate_results_to_checkpoint_dir(spark, keep):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.glob("*/*"))
    materialized_df = keep(spark.range(5))
    assert set(checkpoint_dir.glob("*/*")) - existing_paths
    assert materialized_df.count() == 5


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
