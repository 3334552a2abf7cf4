"""Written outputs read back to what was written: CSV snapshots, JSON reports, prediction lists."""

import json
import math
import os

from tickcast.plans import bar_jobs, scoring
from tickcast.session import run_dir
from tickcast.sources import bars as bar_source
from tickcast.sources.tables import read_table


def _key(r, cols):
    return tuple((None if v is None else (round(v, 6) if isinstance(v, float) else v)) for v in (r[c] for c in cols))


def test_snapshot_csv_round_trip(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    snaps = bar_source.download_snapshot(read_table(spark, d, "bar_downloads"), read_table(spark, d, "download_runs"))
    path = run_dir(spark, "snapshot-test")
    bar_source.write_snapshots(snaps, path)
    back = bar_source.read_snapshots(spark, path)
    cols = ["snapshot", "bar_date", "open", "high", "low", "close", "adj_close", "volume"]
    assert sorted((_key(r, cols) for r in back.collect()), key=repr) == sorted((_key(r, cols) for r in snaps.collect()), key=repr)
    with open(next(os.path.join(dp, f) for dp, _, fs in os.walk(path) for f in fs if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "Date,Open,High,Low,Close,Adj Close,Volume"


def test_profile_report_matches_describe(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    reports = {r["ticker"]: json.loads(r["report"]) for r in bar_jobs.write_profile(spark, d).collect()}
    sb = bar_jobs.split_bars(bar_jobs.merged_bars(spark, d))
    clean = bar_jobs.clean_train(sb, filter_columns=["open"])
    for r in bar_jobs.profile.describe(clean).collect():
        rep = reports[r["ticker"]]
        assert rep["RunID"] == "profile-1" and rep["schema"]["volume"] == "bigint"
        for stat, name in [("count", "count"), ("mean", "mean"), ("std", "std"), ("p25", "25%"), ("max", "max")]:
            want, got = r[stat], rep["stats"][name][r["column"]]
            assert (want is None and got is None) or math.isclose(want, got, rel_tol=1e-9)


def test_prediction_lists_match_scores(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    preds = {}
    for r in scoring.scoring_job(spark, d).collect():
        preds.setdefault(r["request_id"], []).append((r["pos"], r["predicted"]))
    for r in scoring.write_predictions(spark, d).collect():
        got = [p[0] for p in json.loads(r["predictions"])]
        want = [p for _, p in sorted(preds.get(r["request_id"], []))]
        assert r["n_predictions"] == len(got) == len(want)
        assert all(math.isclose(a, b, rel_tol=1e-5) for a, b in zip(got, want))
