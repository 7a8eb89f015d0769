"""End-to-end job tests from input files to output files, mostly run through the CLI."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from millwright.cli import main
from millwright.models.registry import Registry
from millwright.plans.augment import PAST_ONLY, UNLABELLED, augment_data
from millwright.plans.clean import clean_data
from millwright.plans.predict import predict_risk
from millwright.queries.inputs_sql import query
from millwright.schemas import SENSORS
from millwright.sources.files import read_table, write_csv
from tests import plant
from tests.support import write_tables


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    tables = {"sensor_readings": plant.readings(), "failure_logs": plant.failures()}
    tables["training_samples"] = plant.make_samples()
    return write_tables(tmp_path_factory.mktemp("plant"), **tables)


@pytest.fixture(scope="module")
def exports(spark, folder):
    paths = [f"{folder}/sensor_readings.csv", f"{folder}/failure_logs.csv"]
    for path in paths:
        df = read_table(spark, folder, Path(path).stem)
        write_csv(
            df.withColumnsRenamed({"reading_time": "timestamp", "amperage": "current"}),
            path,
        )
    return paths


def read_csv_dir(path):
    return pd.concat(map(pd.read_csv, Path(path).glob("*.csv")))


def list_part_files(folder):
    return sorted(path.name for path in Path(folder).rglob("part-*"))


def test_diagnostics_skip_missing_sensor_and_label_columns(
    spark, folder, tmp_path, caplog
):
    for name in ("sensor_readings", "failure_logs"):
        read_table(spark, folder, name).drop(*SENSORS[1:]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    clean_data(spark, str(tmp_path), str(tmp_path / "clean"), csv_copies=False)
    augment_data(spark, str(tmp_path / "clean"), str(tmp_path / "augment"), UNLABELLED)
    assert set(
        pd.read_parquet(tmp_path / "clean/sensor_distributions.parquet")["feature"]
    ) == {"temperature"}
    assert "Skipping the correlations" in caplog.text
    assert not (tmp_path / "augment/target_correlations.parquet").exists()


@pytest.fixture(scope="module")
def models(spark, folder, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("models"))
    write_csv(
        read_table(spark, folder, "training_samples").drop("sample_id"),
        f"{folder}/samples.csv",
    )
    main(
        [
            "train",
            f"{folder}/samples.csv",
            path,
            "--families",
            "logistic_regression",
            "crystal_ball",
            "--folds",
            "2",
        ]
    )
    return path


def test_training_holds_out_20_percent_and_reports_unknown_families(spark, models):
    unknown, fitted = (
        spark.read.parquet(f"{models}/training_log.parquet")
        .orderBy("model_name")
        .collect()
    )
    assert "Unknown family" in unknown.problem and not unknown.is_best
    assert fitted.is_best and fitted.auc > 0.85
    assert fitted.tp + fitted.fp + fitted.fn + fitted.tn == pytest.approx(
        len(plant.make_samples()) / 5, abs=1
    )
    entry = Registry(spark, models).entries().first()
    assert entry.feature_names == plant.SAMPLE_FEATURES
    assert (entry.evaluation.f1, entry.cv_score) == (fitted.f1, fitted.cv_score)


def test_trained_model_scores_new_files(models, tmp_path, caplog):
    requests = {"equipment_id": ["cool", "hot"], "temperature": [40, 95]}
    requests |= {"pressure": ["140", "140"], "oil_level": [70, 70]}
    (tmp_path / "new.json").write_text(json.dumps(requests | {"humidity": [1, 2]}))
    main(
        [
            "predict",
            models,
            str(tmp_path / "new.json"),
            str(tmp_path / "out"),
            "--model",
            "pr_auc",
            "--levels",
            "2",
        ]
    )
    predictions = read_csv_dir(tmp_path / "out").sort_values("equipment_id")
    assert predictions[["predicted_failure", "risk_level"]].to_numpy().tolist() == [
        [0, 1],
        [1, 2],
    ]
    assert predictions["prediction_timestamp"].notna().all()
    assert "vibration" in caplog.text and "humidity" in caplog.text


def test_nothing_is_written_for_empty_input(spark, models, tmp_path):
    empty_path = (
        f"{write_tables(tmp_path, scoring_requests=[])}/scoring_requests.parquet"
    )
    assert predict_risk(spark, empty_path, str(tmp_path / "out"), models).count() == 0
    assert not (tmp_path / "out").exists()
