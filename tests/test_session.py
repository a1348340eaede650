from pathlib import Path
from unittest.mock import Mock

import pytest

from starhouse.session import (
    get_checkpoint_root,
    run_concurrently,
    materialized,
    temporary_rows,
)


def test_materialized_writes_to_configured_checkpoint_dir(spark):
    files = materialized(spark.range(10)).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_temporary_rows_deletes_only_files_created_in_its_scope(spark):
    def materialize_files():
        return [
            Path(uri.removeprefix("file://"))
            for uri in materialized(spark.range(3)).inputFiles()
        ]

    existing_files = materialize_files()
    with temporary_rows(spark):
        first_temp_files, second_temp_files = run_concurrently(
            spark, [materialize_files, materialize_files]
        )
    assert all(path.exists() for path in existing_files + materialize_files())
    assert first_temp_files and not any(
        path.exists() for path in first_temp_files + second_temp_files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    mock_spark = Mock()
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = (
        mock_spark.conf.get.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(mock_spark)


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(2).count]) == [
        3,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])
