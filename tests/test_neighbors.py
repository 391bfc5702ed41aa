"""Nearest rows equal a full ranking, whatever the points' shape."""

from __future__ import annotations

import numpy as np
import pytest

from ratewise.operators import neighbors

PERSON = "id string, height double, weight double, label int"


def _points(shape: str, count: int) -> np.ndarray:
    random = np.random.default_rng(4)
    points = np.column_stack([random.normal(170, 10, count), random.normal(70, 12, count)]).round(1)
    if shape == "constant height":
        points[:, 0] = 170
    elif shape == "outlier":
        points[0] = 1e12, -1e12
    elif shape == "equal points":
        points[: count // 2] = 170, 70
    elif shape == "diagonal":
        points[:, 1] = points[:, 0]
    return points


@pytest.mark.parametrize("shape", ["spread", "constant height", "outlier", "equal points", "diagonal"])
def test_nearest_rows_equal_full_ranking(spark, monkeypatch, shape):
    monkeypatch.setattr(neighbors, "CELL_ROWS", 50)
    monkeypatch.setattr(neighbors, "TASK_QUERIES", 20)  # much visited cells are copied
    points = _points(shape, 2000)
    train = [(f"t{i}", h, w, i % 3) for i, (h, w) in enumerate(points.tolist())]
    asked = np.concatenate([_points("spread", 60), points[:40], [[170, 70], [500, 0], [-1e13, 1e13]]])
    queries = spark.createDataFrame([(f"q{i}", h, w) for i, (h, w) in enumerate(asked.tolist())] + [("q0", *asked[0].tolist())], "id string, height double, weight double")
    found = {}
    for r in neighbors.nearest_rows(queries, spark.createDataFrame(train, PERSON), 3).collect():
        found.setdefault(r.query_id, []).append((r.distance, r.train_id, r.label))
    assert len(found) == len(asked)
    for i, (h, w) in enumerate(asked):
        distance = np.sqrt((h - points[:, 0]) ** 2 + (w - points[:, 1]) ** 2)
        ranked = sorted((d, t[0], t[3]) for d, t in zip(distance.tolist(), train))
        assert sorted(found[f"q{i}"]) == ranked[:3]


@pytest.mark.parametrize("shape", ["spread", "constant height", "outlier", "equal points", "diagonal"])
def test_cells_hold_about_equally_many_points(shape):
    points = np.unique(_points(shape, 1 << 15) + np.random.default_rng(1).normal(0, 1e-3, (1 << 15, 2)) * (shape != "constant height"), axis=0)
    cells = neighbors.Cells(points, 3)
    held = np.bincount(cells.own(points))
    assert held.max() < 4 * neighbors.CELL_SAMPLE
