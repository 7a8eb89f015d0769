"""Run the jobs from a shell or through spark-submit."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from millwright.models.families import MODEL_FAMILIES
from millwright.models.registry import LATEST, Registry
from millwright.operators.drift import SIGNIFICANCE
from millwright.operators.neighbours import EXACT
from millwright.operators.oversampling import Oversampling
from millwright.operators.performance import DEGRADATION_THRESHOLD
from millwright.operators.risk import ALARM_THRESHOLD, RISK_LEVELS
from millwright.operators.splitting import SEED, TEST_SHARE
from millwright.operators.training_data import TARGET
from millwright.plans.augment import PRESETS
from millwright.plans.backtest import Retraining
from millwright.plans.backtest import backtest as run_backtest
from millwright.plans.drift import check_drift
from millwright.plans.evaluate import evaluate_model
from millwright.plans.experiment import Experiment
from millwright.plans.features import build_features, read_feature_report
from millwright.plans.predict import predict_risk
from millwright.plans.prepare import AUGMENT, STAGES, process_data
from millwright.plans.rebalance import rebalance_features
from millwright.plans.selection import MAX_CORRELATION, select_features
from millwright.plans.tracking import PerformanceHistory, alert_on_degradation
from millwright.plans.train import (
    TrainingPlan,
    read_holdout,
    train_and_evaluate,
    train_model,
)
from millwright.plans.uploads import ReadingStore
from millwright.schemas import TABLE_SCHEMAS
from millwright.session import build_session
from millwright.sources.formats import read_by_extension
from millwright.sources.gateway import read_upload_lines
from millwright.streaming.models import PerformanceMonitor
from millwright.streaming.readings import AnomalyAlerts, ReadingIngestion
from millwright.streaming.runner import read_stream

# The streaming jobs that need nothing but their stream, and the table that each follows.
_STREAMS = {
    "ingestion": (ReadingIngestion, "sensor_readings"),
    "alerts": (AnomalyAlerts, "sensor_readings"),
    "performance": (PerformanceMonitor, "prediction_log"),
}


def prepare(spark: SparkSession, args: Namespace) -> None:
    """Extract, clean and augment the CSV exports of readings and failures."""
    options = {
        "skip_existing": args.skip_existing,
        "stop_after": args.stop_after,
        "augmentation": PRESETS[args.preset],
    }
    process_data(
        spark,
        args.sensor_csv,
        args.failure_csv,
        args.output,
        multiline=not args.split_files,
        **options,
    )


def features(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build train and test tables from the folder of the augmentation stage."""
    build_features(
        spark, args.augmented, args.output, test_share=args.test_share, report=True
    )
    return read_feature_report(spark, args.output)


def select(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write train and test tables without the constant and collinear features of the augmentation stage."""
    return select_features(
        spark,
        args.augmented,
        args.output,
        threshold=args.threshold,
        test_share=args.test_share,
    )


def train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tune, evaluate and save models."""
    options = {
        "test_path": args.test,
        "test_share": args.test_share,
        "sample_size": args.sample_size,
    }
    return train_and_evaluate(
        spark, args.data, args.models, _build_training_plan(args), **options
    ).summary


def fit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fit one family with known settings, and save it with its holdout metrics."""
    holdout = read_holdout(
        spark, args.data, args.test, args.target, args.test_share, args.seed
    )
    registry = Registry(spark, args.models)
    model_id, _ = train_model(
        *holdout,
        registry,
        args.family,
        args.settings,
        seed=args.seed,
        publish=args.publish,
    )
    return (
        registry.entries()
        .filter(f"model_id = {model_id}")
        .select("model_id", "model_name", "evaluation.*")
    )


def backtest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare a model that is retrained every period with one that never is."""
    times = timedelta(days=args.period_days), timedelta(hours=args.delay_hours)
    plan = Retraining(args.family, args.settings, *times, args.target, args.seed)
    return run_backtest(
        read_by_extension(spark, args.data), args.output, plan, args.time
    ).report.orderBy("period_start")


def rebalance(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the feature job's training table with synthetic failures added."""
    oversampling = Oversampling(
        args.ratio, args.neighbours, args.search_reach, args.seed, args.search_trees
    )
    return rebalance_features(
        spark, args.features, args.output, oversampling, args.target
    ).class_counts


def predict(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write failure probabilities and risk levels for new data."""
    options = {
        "model": args.model,
        "family": args.family,
        "threshold": args.threshold,
        "levels": args.levels,
    }
    return (
        predict_risk(spark, args.data, args.output, args.models, **options)
        .groupBy("risk_level")
        .count()
    )


def evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the metrics and curves of a saved model on labelled data."""
    options = {"model": args.model, "family": args.family, "label": args.target}
    return evaluate_model(spark, args.models, args.data, args.output, **options)


def drift(spark: SparkSession, args: Namespace) -> DataFrame:
    """Test new data for drift against old data."""
    return check_drift(spark, args.old, args.new, args.output, args.significance)


def track(spark: SparkSession, args: Namespace) -> None:
    """Record the daily metrics of a prediction log, and of a forecast log if given, in a performance history."""
    baselines = (
        read_by_extension(spark, args.baselines, TABLE_SCHEMAS["metric_baselines"])
        if args.baselines
        else None
    )
    models = Registry(spark, args.models).entries() if args.models else None
    history = PerformanceHistory(spark, args.history, baselines, models, args.threshold)
    history.track_predictions(
        read_by_extension(spark, args.prediction_log, TABLE_SCHEMAS["prediction_log"])
    )
    if args.forecast_log:
        history.track_forecasts(
            read_by_extension(spark, args.forecast_log, TABLE_SCHEMAS["forecast_log"])
        )


def alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the weeks in which a model fell behind its baselines."""
    names = ("prediction_log", "forecast_log", "metric_baselines")
    tables = (
        read_by_extension(spark, getattr(args, name), TABLE_SCHEMAS[name])
        for name in names
    )
    return alert_on_degradation(*tables, args.output, args.threshold).filter("degraded")


def experiment(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run everything from the CSV exports to a tuned model with its reports."""
    run = Experiment(
        spark, args.output, augmentation=PRESETS[args.preset].for_features()
    )
    return run.run(
        args.sensor_csv,
        args.failure_csv,
        _build_training_plan(args),
        multiline=not args.split_files,
    ).summary


def merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge uploaded gateway files into a store with one reading per machine and time."""
    store = ReadingStore(spark, args.store)
    if args.start_from:
        store.start_from(
            read_by_extension(spark, args.start_from, TABLE_SCHEMAS["sensor_readings"])
        )
    store.merge(read_upload_lines(spark, args.uploads))
    return store.read().groupBy("outcome").count()


def stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Follow a folder of arriving Parquet files."""
    make_job, table = _STREAMS[args.kind]
    job = make_job(spark, args.output)
    job.start(read_stream(spark, args.inbox, table), args.every).awaitTermination()
    return job.result()


def _build_training_plan(args: Namespace) -> TrainingPlan:
    oversampling = None
    if args.oversample:
        oversampling = Oversampling(
            args.oversample,
            args.neighbours,
            args.search_reach,
            args.seed,
            args.search_trees,
        )
    return TrainingPlan(
        args.target,
        args.families,
        folds=args.folds,
        seed=args.seed,
        oversampling=oversampling,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("millwright", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(job: Callable, *paths: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        options.set_defaults(job=job)
        for path in paths:
            options.add_argument(path)
        return options

    preparing = command(prepare, "sensor_csv", "failure_csv", "output")
    building = command(features, "augmented", "output")
    selecting = command(select, "augmented", "output")
    training = command(train, "data", "models")
    fitting = command(fit, "data", "models")
    backtesting = command(backtest, "data", "output")
    rebalancing = command(rebalance, "features", "output")
    predicting = command(predict, "models", "data", "output")
    evaluating = command(evaluate, "models", "data", "output")
    comparing = command(drift, "old", "new", "output")
    tracking = command(track, "prediction_log", "history")
    alerting = command(
        alerts, "prediction_log", "forecast_log", "metric_baselines", "output"
    )
    experimenting = command(experiment, "sensor_csv", "failure_csv", "output")
    merging = command(merge, "uploads", "store")
    streaming = command(stream, "inbox", "output")

    preparing.add_argument(
        "--skip-existing",
        action="store_true",
        help="resume after the last finished stage",
    )
    preparing.add_argument("--stop-after", choices=STAGES, default=AUGMENT)
    training.add_argument(
        "--sample-size", type=int, help="use only this many rows, for a quick trial"
    )
    fitting.add_argument(
        "--publish",
        action="store_true",
        help="save boosted trees in the shared table of nodes",
    )
    backtesting.add_argument(
        "--time", default="sample_time", help="the column that holds each row's time"
    )
    backtesting.add_argument("--period-days", type=float, default=7)
    backtesting.add_argument(
        "--delay-hours",
        type=float,
        default=24,
        help="how long an outcome takes to be known",
    )
    rebalancing.add_argument("--ratio", type=float, default=Oversampling.ratio)
    predicting.add_argument("--threshold", type=float, default=ALARM_THRESHOLD)
    predicting.add_argument("--levels", type=int, default=RISK_LEVELS)
    comparing.add_argument("--significance", type=float, default=SIGNIFICANCE)
    selecting.add_argument(
        "--threshold",
        type=float,
        default=MAX_CORRELATION,
        help="the highest correlation to keep",
    )
    tracking.add_argument("--forecast-log", help="the log of the regression models")
    tracking.add_argument(
        "--baselines", help="expected levels, to store a verdict with each record"
    )
    tracking.add_argument(
        "--models", help="a models folder, to store each model's name and version"
    )
    merging.add_argument(
        "--start-from", help="a table of readings to take into the store as well"
    )
    streaming.add_argument("--kind", choices=_STREAMS, required=True)
    streaming.add_argument(
        "--every",
        help="an interval such as '5 minutes'; without it, stop when up to date",
    )
    for options in (preparing, experimenting):
        options.add_argument("--preset", choices=PRESETS, default="inclusive")
        options.add_argument(
            "--split-files",
            action="store_true",
            help="for huge files without quoted line breaks",
        )
    for options in (tracking, alerting):
        options.add_argument("--threshold", type=float, default=DEGRADATION_THRESHOLD)
    for options in (building, selecting, training, fitting):
        options.add_argument("--test-share", type=float, default=TEST_SHARE)
    for options in (training, fitting):
        options.add_argument(
            "--test", help="held-out data; without it a share of the data is held out"
        )
    for options in (fitting, backtesting):
        options.add_argument(
            "--family", choices=MODEL_FAMILIES, default=Retraining.family
        )
        options.add_argument(
            "--settings",
            type=json.loads,
            default={},
            help='as JSON, such as {"max_depth": 5}',
        )
    for options in (training, fitting, backtesting, rebalancing, experimenting):
        options.add_argument("--seed", type=int, default=SEED)
    for options in (
        training,
        fitting,
        backtesting,
        rebalancing,
        evaluating,
        experimenting,
    ):
        options.add_argument("--target", default=TARGET)
    for options in (predicting, evaluating):
        options.add_argument(
            "--model",
            default=LATEST,
            help="a model id, 'latest', or a metric to choose the best by",
        )
        options.add_argument("--family", help="choose within this family only")
    for options in (training, experimenting):
        options.add_argument(
            "--families",
            nargs="+",
            default=list(MODEL_FAMILIES),
            help=f"among {', '.join(MODEL_FAMILIES)}",
        )
        options.add_argument("--folds", type=int, default=3)
        options.add_argument(
            "--oversample",
            type=float,
            metavar="RATIO",
            help="add synthetic failures up to RATIO",
        )
    for options in (training, rebalancing, experimenting):
        options.add_argument("--neighbours", type=int, default=Oversampling.neighbours)
        options.add_argument(
            "--search-reach",
            type=float,
            default=EXACT,
            help="below 1, neighbours are approximate",
        )
        options.add_argument(
            "--search-trees",
            type=int,
            help="cells to search per row, or 0 for an exact search",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("millwright").setLevel(logging.INFO)
    summary = args.job(SparkSession.getActiveSession() or build_session(), args)
    if summary is not None:
        summary.show(truncate=False)
