"""Column helpers and line parsers on small built inputs, odd rows included."""

from __future__ import annotations

from pyspark.sql import functions as F
from ratewise.operators.text import java_string_hash
from ratewise.sources import lines as L


def java_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split():
        h = (h * 31 + int(unit, 16)) & 0xFFFFFFFF
    return h


def test_string_hash_matches_utf16_rule(spark):
    words = ["a", "Kalo", "kalo.", "hello world", "naïve", "日本語", "x😀y", "😀", "", "zz" * 40]
    df = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["h"] for r in df.select("w", java_string_hash(F.col("w")).alias("h")).collect()}
    for w in words:
        assert got[w] == java_hash(w), w


def _lines(spark, rows):
    return spark.createDataFrame([(i, s) for i, s in enumerate(rows)], "line_id long, line string")


def test_spend_lines(spark):
    # Made-up spend lines: header, blank, ok, trailing comma, empty field, n/a, wrong width.
    rows = ["Channel, Region,Fresh,Milk,Grocery,Frozen,Detergents_Paper,Delicassen", "   ",
            "2, 3, 1, 2, 3, 4, 5, 6", " 1,3,1,2,3,4,5,6, ", "1,,1,2,3,4,5,6", "1,n/a,1,2,3,4,5,6",
            "1,2,3,4,5,6,7", "1,2,3,4,5,6,7,8,9"]
    got = {r["line_id"]: (r["status"], r["features"]) for r in L.parse_spend_lines(_lines(spark, rows)).collect()}
    assert got[0][0] == "header" and got[1][0] == "blank"
    assert got[2] == ("ok", [2.0, 3.0, 1.0, 2.0, 3.0, 4.0, 5.0, 6.0])
    assert got[3][0] == "ok"
    assert [got[i][0] for i in (4, 5, 6, 7)] == ["bad"] * 4


def test_labeled_points(spark):
    rows = ["(1.0,[1,2,3,4,5,6])", "(0.0,(6,[0,5],[1.5,2.5]))", "(1.0,(6,[0,0],[1,2]))",
            "(1.0,(6,[6],[1]))", "(1.0,[1,2,3])", "", "(x,[1,2,3,4,5,6])", " (0,(6,[],[])) "]
    got = {r["line_id"]: r for r in L.parse_labeled_points(_lines(spark, rows)).collect()}
    assert got[0]["features"] == [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]
    assert got[1]["features"] == [1.5, 0.0, 0.0, 0.0, 0.0, 2.5] and got[1]["label"] == 0.0
    assert [got[i]["status"] for i in (2, 3, 4, 5, 6)] == ["bad", "bad", "bad", "blank", "bad"]
    assert got[7]["status"] == "ok" and got[7]["features"] == [0.0] * 6


def test_libsvm(spark):
    rows = ["1 1:0.5 3:2", "0 2:1 2:3", "0 3:1 1:2", "", "x 1:1", "1 4:1e1"]
    got = {r["line_id"]: r for r in L.parse_libsvm(_lines(spark, rows)).collect()}
    assert got[0]["features"] == [0.5, 0.0, 2.0, 0.0]
    assert got[5]["features"] == [0.0, 0.0, 0.0, 10.0]
    assert [got[i]["status"] for i in (1, 2, 3, 4)] == ["bad", "bad", "blank", "bad"]


def test_labeled_text_and_people(spark):
    rows = ["1,30 1 2 0", " 0,1 2 3 4 ", "1,1 2 3", "", "2,a b c d"]
    got = {r["line_id"]: r for r in L.parse_labeled_text(_lines(spark, rows)).collect()}
    assert got[0]["features"] == [30.0, 1.0, 2.0, 0.0] and got[1]["label"] == 0.0
    assert [got[i]["status"] for i in (2, 3, 4)] == ["bad", "blank", "bad"]
    people = spark.createDataFrame(
        [(1, "knn_train", "P1 170\t65 1"), (2, "knn_train", "P2 170 65"), (3, "knn_query", "Q1 160 50"),
         (4, "knn_query", "Q2 160 50 1"), (5, "knn_train", "P3 1 2 1.5")],
        "line_id long, source string, line string")
    got = {r["line_id"]: r for r in L.parse_knn_rows(people).collect()}
    assert got[1]["status"] == "ok" and got[1]["weight"] == 65.0 and got[1]["label"] == 1
    assert got[3]["status"] == "ok" and got[3]["label"] is None
    assert [got[i]["status"] for i in (2, 4, 5)] == ["bad", "bad", "bad"]


def test_loan_fields_and_baskets(spark):
    # Made-up loan lines with missing, empty and extra fields.
    df = spark.createDataFrame([(1, "A&b&c&d"), (2, "A&&"), (3, ""), (4, "A")], "line_id long, line string")
    got = {r["line_id"]: (r["loanappid"], r["basic"], r["update_time"]) for r in L.parse_loan_lines(df).collect()}
    assert got == {1: ("A", "b", "c"), 2: ("A", "", ""), 3: ("", None, None), 4: ("A", None, None)}
    b = spark.createDataFrame([(1, " tea  milk tea "), (2, "")], "basket_id long, line string")
    got = {r["basket_id"]: r["items"] for r in L.parse_basket(b).collect()}
    assert got == {1: ["tea", "milk", "tea"], 2: []}


def test_vectors_and_prediction_join(spark):
    from ratewise.operators.ratings import join_predictions, regression_error
    rows = ["0.5 1.5", "1\t2\t3", "", "1 x"]
    got = {r["line_id"]: (r["status"], r["features"]) for r in L.parse_vectors(_lines(spark, rows)).collect()}
    assert got == {0: ("ok", [0.5, 1.5]), 1: ("ok", [1.0, 2.0, 3.0]), 2: ("blank", None), 3: ("bad", None)}
    actual = spark.createDataFrame([(1, 1, 4.0), (1, 1, 2.0), (2, 1, 3.0)], "user_id long, item_id long, rating double")
    pred = spark.createDataFrame([(1, 1, 3.0), (3, 1, 1.0)], "user_id long, item_id long, prediction double")
    joined = join_predictions(actual, pred)
    assert joined.count() == 2
    err = regression_error(joined).first()
    assert err["n_scored"] == 2 and abs(err["mse"] - 1.0) < 1e-12


def test_numbers_that_only_look_right_are_bad(spark):
    # Made-up lines: a line separator after the last number, and numbers that do not fit their column.
    status = lambda frame: [r["status"] for r in frame.orderBy("line_id").collect()]
    assert status(L.parse_spend_lines(_lines(spark, ["1,2,3,4,5,6,7,8\u2028", "1,2,3,4,5,6,7,8"]))) == ["bad", "ok"]
    assert status(L.parse_labeled_text(_lines(spark, ["1,1 2 3 4\u2028", "1\u2028,1 2 3 4"]))) == ["bad"] * 2
    assert status(L.parse_labeled_points(_lines(spark, ["(1.0,[1,2,3,4,5,6\u2028])", "(1.0\u2028,[1,2,3,4,5,6])"]))) == ["bad"] * 2
    assert status(L.parse_libsvm(_lines(spark, ["1 1:2", "1 3000000000:1", "1 99999999999999999999:1"]))) == ["ok", "bad", "bad"]
    people = spark.createDataFrame([(1, "knn_train", "P1 170 65 99999999999"), (2, "knn_train", "P1 170 65 1\u2028")], "line_id long, source string, line string")
    assert status(L.parse_knn_rows(people)) == ["bad"] * 2
