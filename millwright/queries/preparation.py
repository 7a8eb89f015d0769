"""Training data preparation: splitting, sampling, scaling, encoding, feature selection and class rebalancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwright.models.examples import Examples
from millwright.operators import splitting, training_data
from millwright.operators.components import PrincipalAxes
from millwright.operators.encoding import LabelEncoder, OneHotEncoder, digits
from millwright.operators.neighbours import APPROXIMATE, nearest_neighbours
from millwright.operators.oversampling import Oversampling, minority_label
from millwright.operators.scaling import Scaler
from millwright.operators.splitting import TRAIN, select_split
from millwright.queries.inputs import (
    SAMPLE_ID,
    read_raw_readings,
    load_feature_matrix,
    load_split_readings,
)
from millwright.schemas import (
    LABEL,
    MACHINE_TYPE,
    READING_ID,
    READING_TIME,
    SENSORS,
    SPLIT,
)
from millwright.sources.files import read_table, write_parquet
from millwright.workspace import new_folder_path

SAMPLE_SIZE = 3000
NUM_SELECTED_FEATURES = 2


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each timestamped reading to the train or test split and include the cutoff time."""
    readings_df = read_raw_readings(spark, folder).select(READING_ID, READING_TIME)
    cutoff = splitting.time_cutoff(readings_df, READING_TIME)
    return splitting.split_at(
        readings_df.withColumn("cutoff_time", cutoff), READING_TIME, cutoff
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a seeded random train/test split of the labelled samples, stratified by failure label."""
    samples_df = read_table(spark, folder, "training_samples")
    return splitting.split_at_random(
        samples_df.select(
            SAMPLE_ID, training_data.to_binary_label(training_data.TARGET)
        ),
        SAMPLE_ID,
    )


def sample_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a seeded uniform sample of the readings for quick experiments."""
    return splitting.sample_rows(
        read_raw_readings(spark, folder), READING_ID, SAMPLE_SIZE
    )


def scale_minmax(spark: SparkSession, folder: str) -> DataFrame:
    """Min-max scale each sensor column to [0, 1]."""
    sensors_df = read_raw_readings(spark, folder).select(READING_ID, *SENSORS)
    return Scaler.fit(sensors_df, SENSORS, "minmax").apply(sensors_df)


def scale_on_train(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise each sensor column and save the scaler, fitting only on the training split to avoid data leakage."""
    sensors_df = load_split_readings(spark, folder).select(READING_ID, SPLIT, *SENSORS)
    scaler = Scaler.fit(select_split(sensors_df, TRAIN), SENSORS)
    write_parquet(scaler.to_table(spark), new_folder_path(spark, "scaler"))
    return scaler.apply(sensors_df)


def one_hot_encode(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode the machine type as digit strings, with and without the first category."""
    readings_df = read_raw_readings(spark, folder)
    encoder = OneHotEncoder.fit(readings_df, [MACHINE_TYPE])
    flag_columns = encoder.flag_names(MACHINE_TYPE)
    encoded_df = encoder.apply(
        readings_df.withColumn(
            "hot_column", F.concat(F.lit(f"{MACHINE_TYPE}_"), MACHINE_TYPE)
        )
    )
    return encoded_df.select(
        READING_ID,
        digits(flag_columns).alias("flags"),
        digits(flag_columns[1:]).alias("flags_drop_first"),
        "hot_column",
    )


def label_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Label-encode the machine type using a vocabulary saved from the training split, and flag unseen types."""
    readings_df = load_split_readings(spark, folder).select(
        READING_ID, SPLIT, MACHINE_TYPE
    )
    vocabulary_df = LabelEncoder.fit(
        select_split(readings_df, TRAIN), MACHINE_TYPE
    ).vocabulary
    encoder = LabelEncoder(
        MACHINE_TYPE, write_parquet(vocabulary_df, new_folder_path(spark, "vocabulary"))
    )
    return encoder.apply(readings_df).withColumn(
        "unseen", F.isnull(f"{MACHINE_TYPE}_encoded")
    )


def model_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each sample's numeric features and label, split by time, excluding columns that leak the target."""
    return load_feature_matrix(spark, folder)[0]


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute class counts, shares and weights for each split."""
    return training_data.class_balance(model_matrix(spark, folder), [SPLIT])


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    """Rank features by ANOVA F-statistic on the training split and flag the top k."""
    matrix_df, feature_columns = load_feature_matrix(spark, folder)
    return training_data.select_k_best(
        select_split(matrix_df, TRAIN), feature_columns, NUM_SELECTED_FEATURES
    )


def principal_axes(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and return the PCA axes of the training split. The result is empty if all variances are zero."""
    matrix_df, feature_columns = load_feature_matrix(spark, folder)
    axes = PrincipalAxes.fit(select_split(matrix_df, TRAIN), feature_columns)
    axes_df = write_parquet(axes.to_table(spark), new_folder_path(spark, "axes"))
    return axes_df.filter(F.lit(bool(axes.variances.any())))


def _load_training_examples(spark: SparkSession, folder: str) -> Examples:
    matrix_df, feature_columns = load_feature_matrix(spark, folder)
    return Examples.of(select_split(matrix_df, TRAIN), SAMPLE_ID, feature_columns)


def oversample_minority(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the synthetic training rows needed to bring the minority class up to 20% of the majority class."""
    examples = _load_training_examples(spark, folder)
    synthetic_df = Oversampling().synthesize(examples.rows, examples.counts)
    feature_exprs = {
        name: F.col("vector")[index] for index, name in enumerate(examples.features)
    }
    return synthetic_df.withColumns(feature_exprs).drop("distance", "vector")


def approx_minority_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find five approximate nearest neighbours, with high recall, for each minority-class training row."""
    examples = _load_training_examples(spark, folder)
    minority_df = examples.rows.filter(F.col(LABEL) == minority_label(examples.counts))
    return nearest_neighbours(
        minority_df, Oversampling.neighbours, reach=APPROXIMATE
    ).withColumnRenamed("id", SAMPLE_ID)
