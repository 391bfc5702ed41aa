"""Cases that once slipped through: large ids, moved files, odd line breaks, low rank, few pairs."""

from __future__ import annotations

import numpy as np
from ratewise.operators import decomposition, ratings


def test_answer_followed_by_a_line_break_is_rejected(spark):
    rows = spark.createDataFrame([(i, 1, 1, a) for i, a in enumerate(["4", " 4 ", "4\u0085", "4\u2028", "4\r"])], "answer_id long, user_id long, item_id long, answer string")
    assert [r.status for r in ratings.validate_answers(rows).orderBy("answer_id").collect()] == ["accepted"] * 2 + ["rejected"] * 3


def test_rank_one_matrix_has_one_singular_value(spark):
    rows = spark.createDataFrame([([float(i), 2.0 * i, 3.0 * i],) for i in range(1, 200)], "features array<double>")
    values, vectors = decomposition.truncated_svd(rows, 2, 3)
    assert len(values) == 1 and np.isclose(values[0], np.sqrt(14 * sum(i * i for i in range(1, 200))))
