"""Synthetic test data for a small plant, including many deliberate edge cases."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np

from millwright.schemas import SENSORS
from tests.support import timestamp_at

NAN, INF = math.nan, math.inf
SAMPLE_FEATURES = [*SENSORS, "shaft_speed", "oil_level", "run_hours", "under_load"]

_MACHINE_ID_FORMATS = ("MX-00{}", "mx{}", " Süd/{}")
_MACHINE_TYPES = ("pump", "Pump", "fan, spare", "粉砕機", "kiln`v2.0 ", None)


def failures(count: int = 30, seed: int = 1) -> list[dict]:
    """Generate six weeks of unordered failure logs for machines 1-3, with ties, duplicates, nulls and unknown IDs."""
    rng = np.random.default_rng(seed)
    rows = [
        {
            "failure_id": f"WO-{i}",
            "equipment_id": _MACHINE_ID_FORMATS[i % 2].format(i % 3 + 1),
            "failure_timestamp": timestamp_at(6 * int(rng.integers(0, 168))),
            "failure_type": ("wear", "Wear", "leak", None)[i % 4],
            "repair_duration": (float(i), None, 4.0)[i % 3],
            "repair_cost": NAN if i % 4 == 2 else float(rng.integers(100, 900)),
        }
        for i in range(count)
    ]
    rows += [
        rows[0],
        rows[1] | {"failure_type": "jam"},
        rows[2] | {"equipment_id": "MX-99"},
    ]
    rows += [
        rows[3]
        | {"failure_timestamp": rows[3]["failure_timestamp"] + timedelta(hours=5)}
    ]
    rows += [
        rows[4] | {"equipment_id": "unassigned"},
        rows[5] | {"failure_timestamp": None},
    ]
    return [row | {"log_no": i} for i, row in enumerate(rows, start=1)]


def readings(count: int = 900, seed: int = 2) -> list[dict]:
    """Generate readings whose vibration and temperature rise before :func:`failures`. Half belong to machine 1."""
    rng = np.random.default_rng(seed)
    failure_logs = failures()
    rows = []
    for i in range(count):
        machine = int(rng.choice([1, 2, 3, 4, 5], p=[0.5, 0.2, 0.2, 0.09, 0.01]))
        timestamp = timestamp_at(int(rng.integers(0, 1008)))
        is_failing = any(
            log["equipment_id"].endswith(str(machine))
            and timestamp < log["failure_timestamp"] <= timestamp + timedelta(1)
            for log in failure_logs
            if log["failure_timestamp"]
        )
        sensor_values = rng.normal(
            [60 + 7 * is_failing, 2 + 0.5 * is_failing, 140, 30], [4, 0.5, 9, 3]
        ).round(2)
        equipment_id = _MACHINE_ID_FORMATS[i % 3].format(machine)
        row = {
            "reading_time": timestamp,
            "equipment_id": equipment_id,
            "equipment_type": _MACHINE_TYPES[(machine + i % 2) % 6],
        }
        rows.append(row | dict(zip(SENSORS, sensor_values.tolist())))
    for i, edge_value in enumerate([None, NAN, INF, -INF, 0.0, 1e4] * 4):
        rows[7 * i][SENSORS[i // 6]] = edge_value
    rows += [
        rows[1],
        rows[7],
        rows[2] | {"equipment_id": None},
        rows[3] | {"reading_time": None},
    ]
    rows += [
        rows[4] | {"equipment_id": "MX-1 "},
        rows[5] | {"equipment_id": "SN" + "9" * 25},
    ]
    return [row | {"reading_id": 3 * i} for i, row in enumerate(rows, start=1)]


def make_samples(count: int = 700, seed: int = 3) -> list[dict]:
    """Generate imbalanced labelled samples in which several features jointly predict failure."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        label = int(rng.random() < 0.11)
        means = np.array([60, 2, 140, 30, 1450, 70, 2000]) + label * np.array(
            [7, 0.3, -9, 0, 0, -10, 300]
        )
        *sensor_values, run_hours = (
            rng.normal(means, [5, 0.6, 9, 3, 40, 8, 700]).round(2).tolist()
        )
        row = {
            "sample_time": timestamp_at(i // 2),
            "equipment_id": f"MX-{i % 9}",
            "failure_soon": label,
        }
        rows.append(
            row
            | dict(
                zip(SAMPLE_FEATURES, [*sensor_values, int(run_hours), i % 3 > 0]),
                failure_within_24h=label,
            )
        )
    rows[3] |= {"amperage": NAN, "under_load": None}
    rows[4] |= {"shaft_speed": INF, "failure_within_24h": None}
    rows[5] |= {"sample_time": None}
    rows += [next(row for row in rows if row["failure_within_24h"])] * 8 + [rows[-1]]
    return [row | {"sample_id": 10 * i} for i, row in enumerate(rows, start=1)]
