"""Tests for disk usage when fitting, saving and reloading models."""

import time
from contextlib import suppress
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.dataset as ds
import pytest

from millwright import workspace
from millwright.queries import training
from millwright.queries.inputs import SAMPLE_ID
from tests.support import scratch_files


def test_fit_leaves_only_model_files_on_disk(spark, samples_folder):
    examples, test_df = training._load_train_test_split(spark, samples_folder)
    with scratch_files() as list_remaining:
        [model] = training._fit_default_models(examples, ["random_forest"]).values()
        assert set(list_remaining()) == {
            Path(urlparse(file).path).parent for file in model.nodes.inputFiles()
        }
    assert len(model.predict(test_df).collect()) == test_df.count()


def test_reloaded_models_share_one_copy_of_test_set(spark, samples_folder):
    with scratch_files() as list_remaining:
        comparison_df = training.model_save_reload(spark, samples_folder)
        tables = [
            ds.dataset(folder)
            for folder in list_remaining()
            if any(folder.glob("*.parquet"))
        ]
    assert [
        2 * table.count_rows() for table in tables if SAMPLE_ID in table.schema.names
    ] == [comparison_df.count()]


def test_temporary_checkpoint_frees_shuffle_files_and_is_deleted_on_error(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    # Arbitrary incompressible marker used to find these rows in the shuffle files.
    marker = "p8Hs4JcWm1Ye6UdQ"
    df = (
        spark.range(20)
        .selectExpr("id", f"concat('{marker}', id) AS note")
        .repartition(2, "id")
    )

    def is_marker_in_shuffle_files():
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                if marker.encode() in file.read_bytes():
                    return True
        return False

    with scratch_files() as list_remaining:
        with pytest.raises(InterruptedError), workspace.temporary_checkpoint(
            df
        ) as checkpointed_df:
            deadline = time.monotonic() + 20
            while is_marker_in_shuffle_files() and time.monotonic() < deadline:
                time.sleep(0.2)
            assert not is_marker_in_shuffle_files()
            assert (
                len(list_remaining()),
                checkpointed_df.rdd.getNumPartitions(),
                checkpointed_df.count(),
            ) == (1, 2, 20)
            raise InterruptedError
        assert not list_remaining()
