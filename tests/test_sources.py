"""Parsing landed files, uploads, registry chains and the tracking log on rows built here."""

import datetime as dt

from tickcast.sources import registry, tracking, uploads

T0 = dt.datetime(2024, 5, 1, 12, 0)
HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"


def landing_rows(spark, path, lines, arrived=T0):
    return spark.createDataFrame([(path, arrived, i + 1, text) for i, text in enumerate(lines)],
                                 "file_path string, arrived_at timestamp_ntz, line_no int, line string")


def upload_rows(spark, request_id, name, lines, ticker="T"):
    return spark.createDataFrame([(request_id, T0, ticker, name, i + 1, text) for i, text in enumerate(lines)],
                                 "request_id bigint, uploaded_at timestamp_ntz, ticker string, file_name string, "
                                 "line_no int, line string")


def test_upload_values_and_flatten(spark):
    up = upload_rows(spark, 1, "a.csv", ["Close, Open", "1.5,  2.25 ", "n/a,", "3,4,5"])
    vals = [(r["pos"], r["value"]) for r in uploads.scan_scoring_input(up).orderBy("pos").collect()]
    assert vals == [(0, 2.25), (1, None), (2, 4.0)]
    flat = [(r["pos"], r["value"]) for r in uploads.flatten_values(up).orderBy("pos").collect()]
    assert flat == [(0, 1.5), (1, 2.25), (2, None), (3, None), (4, 3.0), (5, 4.0)]


def test_upload_checks(spark):
    prod = spark.createDataFrame([("T", "m1")], "ticker string, model_id string")
    long = ["Open"] + [str(i) for i in range(51)]
    rows = (upload_rows(spark, 1, "a.CSV", long).unionByName(upload_rows(spark, 2, "b.csv", ["Close"] + long[1:]))
            .unionByName(upload_rows(spark, 3, "c.csv", long[:40])).unionByName(upload_rows(spark, 4, "d.csv", long, None))
            .unionByName(upload_rows(spark, 5, "e.csv", long, "Q")).unionByName(upload_rows(spark, 6, "f.csv", long)))
    got = {r["request_id"]: r["reason"] for r in uploads.validate_uploads(rows, prod).collect()}
    assert got == {1: "not_csv", 2: "no_open_column", 3: "too_short", 4: "no_model", 5: "no_model", 6: None}


def test_lineage_chain_missing_parent_and_cycle(spark):
    reg = spark.createDataFrame([("a", None), ("b", "a"), ("c", "b"), ("d", "zz"), ("x", "y"), ("y", "x")],
                                "model_id string, parent_id string")
    got = {r["model_id"]: (r["root_id"], r["depth"]) for r in registry.model_lineage(spark, reg).collect()}
    assert got["a"] == ("a", 0) and got["b"] == ("a", 1) and got["c"] == ("a", 2)
    assert got["d"] == ("d", 0)
    assert got["x"] == ("x", 2) and got["y"] == ("y", 2)


def test_lineage_of_long_chains_and_chains_into_cycles(spark):
    chain = [(f"m{i:05d}", f"m{i - 1:05d}" if i else None) for i in range(3000)]
    loop = [("a", "b"), ("b", "a"), ("c", "a"), ("d", "c"), ("s", "s"), ("t", "s")]
    reg = spark.createDataFrame(chain + loop, "model_id string, parent_id string")
    got = {r["model_id"]: (r["root_id"], r["depth"]) for r in registry.model_lineage(spark, reg).collect()}
    assert all(got[f"m{i:05d}"] == ("m00000", i) for i in range(3000))
    assert {m: got[m] for m, _ in loop} == {"a": ("a", 2), "b": ("b", 2), "c": ("a", 3), "d": ("a", 4), "s": ("s", 1),
                                            "t": ("s", 2)}


def test_run_log_counts_epochs_without_a_step(spark):
    rows = [(1, 0, 0, "metric", "loss", "1", T0), (1, 0, None, "metric", "loss", "1", T0),
            (1, None, None, "metric", "loss", "1", T0), (1, 3, 1, "param", "units", "1", T0)]
    log = spark.createDataFrame(rows, "run_id bigint, trial_id int, step int, kind string, name string, "
                                      "value string, logged_at timestamp_ntz")
    assert tracking.run_log(log).first()["n_epochs"] == 3


def test_loss_curves_dedupe_and_parsing(spark):
    rows = [(1, 0, 0, "metric", "val_loss", " 0.5", T0), (1, 0, 0, "metric", "val_loss", "0.4", T0),
            (1, 0, 0, "metric", "loss", "0.9", T0), (1, 0, 0, "metric", "loss", "0.1", T0 - dt.timedelta(hours=1)),
            (1, 0, 1, "metric", "val_loss", "NaN", T0), (1, 0, 2, "metric", "val_loss", "inf", T0)]
    log = spark.createDataFrame(rows, "run_id bigint, trial_id int, step int, kind string, name string, "
                                      "value string, logged_at timestamp_ntz")
    c = {r["step"]: (r["loss"], r["val_loss"]) for r in tracking.trial_loss_curves(log).collect()}
    # equal logged_at: the smallest text wins, and " 0.5" sorts before "0.4"
    assert c[0] == (0.9, 0.5)
    assert c[1][0] is None and c[1][1] != c[1][1]
    assert c[2][1] == float("inf")
