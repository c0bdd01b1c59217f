"""Where jobs keep their intermediate data."""

from unittest.mock import MagicMock

import pytest

from marketlake.session import work_root


def _session(master: str, folder: str | None) -> MagicMock:
    """Stands in for a session on a cluster, which tests don't have."""
    spark = MagicMock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = folder
    return spark


def test_cluster_without_shared_folder_is_an_error():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_root(_session("spark://host:7077", None))


def test_cluster_uses_the_shared_folder():
    assert work_root(_session("spark://host:7077", "hdfs://store/work/")) == "hdfs://store/work"
