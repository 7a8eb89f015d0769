import math

import numpy as np
import pytest

from millwright.operators import windows
from millwright.operators.frames import create_small_df
from millwright.operators.series import ChunkedSeries
from millwright.queries import signals
from millwright.queries.ingestion_sql import SORT_SERIES
from millwright.schemas import SENSORS
from tests import plant
from tests.support import run_sql, values, write_tables


def make_series(spark, *groups):
    rows = [(key, x) for key, group in enumerate(groups) for x in group]
    df = create_small_df(
        spark,
        [(i, *row) for i, row in enumerate(rows)],
        "reading_id int, key int, x double",
    )
    return ChunkedSeries.of(df, ["key"], ["reading_id"], history=5)


@pytest.mark.parametrize(
    ("style", "means", "first_std"),
    [
        (windows.UP_TO_CURRENT, [2, 3, 4, 6, 9], None),
        (windows.RollingWindowSpec(lone_value_has_zero_std=True), [2, 3, 4, 6, 9], 0),
        (windows.PAST_ONLY, [None, 2, 3, 4, None], None),
        (windows.COMPLETE_ONLY, [0, 0, 4, 6, 0], 0),
    ],
)
def test_rolling_statistics_follow_window_spec(spark, style, means, first_std):
    rolling_df = windows.rolling_statistics(
        make_series(spark, [2, 4, 6, 8], [9]), ["x"], [3], style
    )
    assert values(rolling_df, "x_rolling_mean_3") == means
    assert values(rolling_df, "x_rolling_std_3")[0] == first_std


def test_constant_window_has_zero_std_after_spike(spark):
    rolling_df = windows.rolling_statistics(
        make_series(spark, [1e15, 0.1, 0.1, 0.1]), ["x"], [3]
    )
    assert (
        values(rolling_df, "x_rolling_mean_3")[-1],
        values(rolling_df, "x_rolling_std_3")[-1],
    ) == (0.1, 0)


@pytest.mark.parametrize(
    ("zero_if_undefined", "expected"), [(False, [None, -1, None]), (True, [0, -1, 0])]
)
def test_pct_change_from_zero_is_undefined(spark, zero_if_undefined, expected):
    lagged_df = windows.with_lags(make_series(spark, [2, 0, 3]), ["x"], [1]).to_frame()
    changes_df = windows.with_changes(
        lagged_df, ["x"], [1], zero_if_undefined=zero_if_undefined
    )
    assert values(changes_df, "x_pct_change_1") == expected


def test_anomaly_scores_of_rising_constant_and_short_series(spark):
    scored_df = windows.anomaly_scores(
        make_series(spark, [1, 2, 3], [5, 5, 5], [1, 9]), size=3
    )
    assert values(scored_df, "x_anomaly") == [0, 0, 1, 0, 0, 0, None, None]
    assert values(scored_df, "anomaly_score") == [0, 0, 1, 0, 0, 0, 0, 0]


def test_fft_window_excludes_current_row(spark):
    spectral_df = windows.spectral_features(
        make_series(spark, [1, 2, 3, 4, None, 5]), ["x"], 4
    )
    assert values(spectral_df, "x_fft_energy") == [
        0,
        0,
        0,
        0,
        pytest.approx(12 + 4 * math.sqrt(2)),
        None,
    ]
    assert values(spectral_df, "x_fft_peak") == [0, 0, 0, 0, 10, None]


def test_odd_length_fft_window_has_no_nyquist_bin(spark):
    spectral_df = windows.spectral_features(
        make_series(spark, [1, -2, 4, 0, 3, 7]), ["x"], 5
    )
    assert values(spectral_df, "x_fft_energy")[-1] == pytest.approx(
        np.abs(np.fft.fft([1, -2, 4, 0, 3])).sum()
    )


def test_spectral_features_match_per_row_fft(spark, small_pieces, tmp_path):
    input_dir = write_tables(tmp_path, sensor_readings=plant.readings())
    actual_pdf = (
        signals.spectral_features(spark, input_dir).toPandas().set_index("reading_id")
    )
    sorted_pdf = (
        run_sql(SORT_SERIES, input_dir).to_pandas().sort_values("series_position")
    )
    assert len(actual_pdf) == len(sorted_pdf)
    for _, equipment_pdf in sorted_pdf.groupby("equipment_id"):
        for sensor in SENSORS:
            x = equipment_pdf[sensor].to_numpy()
            spectra = [
                np.abs(np.fft.fft(x[i - 50 : i])) if i >= 50 else np.zeros(1)
                for i in range(len(x))
            ]
            features = actual_pdf.loc[
                equipment_pdf["reading_id"],
                [f"{sensor}_fft_energy", f"{sensor}_fft_peak"],
            ]
            np.testing.assert_allclose(
                features,
                [(spectrum.sum(), spectrum.max()) for spectrum in spectra],
                rtol=1e-12,
            )
