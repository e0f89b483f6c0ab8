from functools import partial
from pathlib import Path
from threading import Barrier
from unittest.mock import Mock

import pytest

from paylens import workspace


def mock_spark_session(master: str, checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_shared_folder_uses_configured_checkpoint_dir():
    assert (
        workspace.get_shared_folder(mock_spark_session("yarn", "/shared/scratch"))
        == "/shared/scratch"
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark_session(master, None))


def test_scratch_folders_are_unique_empty_and_under_shared_folder(spark):
    first_dir, second_dir = (
        workspace.create_scratch_folder(spark, "test") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(workspace.get_shared_folder(spark))
    assert list(Path(first_dir.removeprefix("file:")).iterdir()) == []


def test_dataframe_is_persisted_to_disk_and_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(RuntimeError, match="stopped"), workspace.kept_on_disk(
        df, eager=True
    ):
        assert workspace.is_cached(spark.range(7)) and not df.storageLevel.useMemory
        raise RuntimeError("stopped")
    assert not workspace.is_cached(df)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert workspace.run_together(spark, [spark.range(n).count for n in (3, 1, 2)]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        workspace.run_together(spark, [spark.range(1).count, lambda: 1 / 0])


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def set_and_get_property(value):
        sc.setLocalProperty("paylens.test", value)
        barrier.wait()
        return sc.getLocalProperty("paylens.test")

    assert workspace.run_together(
        spark, [partial(set_and_get_property, v) for v in "ab"]
    ) == ["a", "b"]
