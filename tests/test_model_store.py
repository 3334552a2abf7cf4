"""Jobs that apply, compare and release models, against forecasts worked out by hand, each reading what others published."""

import datetime as dt

import pytest
from service import FAR, NEAR, model_row, price_forecast, tensor_rows, upload, weekdays, write_service

from tickcast.plans import model_jobs, scoring
from tickcast.session import run_dir
from tickcast.sources.store import ModelStore

SCALERS = {"old": (40.0, 60.0), "older": (45.0, 45.0), "new": (30.0, 70.0), "only": (90.0, 110.0)}
WEIGHTS = {"old": FAR, "older": FAR, "new": NEAR, "only": NEAR}
VALUES = [50 + i % 7 for i in range(60)]


@pytest.fixture(scope="module")
def service(spark):
    """AAA has two production models and a challenger that is better; BBB has one model."""
    folder = run_dir(spark, "service")
    at = lambda d: dt.datetime(2025, 1, d)
    models = [model_row("older", "AAA", 1, 1, "Production", at(1), SCALERS["older"]), model_row("old", "AAA", 1, 2, "Production", at(2), SCALERS["old"]),
              model_row("new", "AAA", 1, 3, "None", at(3), SCALERS["new"]), model_row("only", "BBB", 2, 1, "Production", at(1), SCALERS["only"])]
    prices = write_service(spark, folder, models=models, weights=WEIGHTS, uploads=upload(7, at(9), "AAA", VALUES) + upload(8, at(10), "CCC", VALUES))
    return folder, prices


def _test_forecasts(prices, model):
    """(day, open, forecast) of a ticker's test windows: the last fifth of 300 bars."""
    test = list(prices.items())[240:]
    return [(day, value, price_forecast(WEIGHTS[model], SCALERS[model], [v for _, v in test[i - 50 : i]])) for i, (day, value) in enumerate(test) if i >= 50]


def _error(rows):
    return sum((value - forecast) ** 2 for _, value, forecast in rows) / len(rows)


def test_predictions_are_those_of_the_stored_network(spark, service):
    folder, prices = service
    got = sorted(tuple(r) for r in model_jobs.predict(spark, folder).collect())
    want = [(t, m, *r) for t, m in (("AAA", "old"), ("BBB", "only")) for r in _test_forecasts(prices[t], m)]
    assert [r[:3] for r in got] == [r[:3] for r in want] and len(got) == 20
    assert all(g[3:] == pytest.approx(w[3:]) for g, w in zip(got, want))
    errors = {(r.ticker, r.split): r.mse for r in model_jobs.mse(spark, folder).collect()}
    assert errors["BBB", "test"] == pytest.approx(_error(_test_forecasts(prices["BBB"], "only")))


def test_comparison_and_chart(spark, service):
    folder, prices = service
    old, new = (_test_forecasts(prices["AAA"], m) for m in ("old", "new"))
    row, = model_jobs.compare_models(spark, folder).collect()
    assert tuple(row)[:4] == ("AAA", "old", "new", 10) and tuple(row)[4:] == pytest.approx((_error(old), _error(new)))
    chart = {r.bar_date: tuple(r)[2:] for r in model_jobs.actual_vs_predicted(spark, folder).collect()}
    assert chart.keys() == {r[0] for r in old} and all(chart[a[0]] == pytest.approx((a[1], a[2], b[2])) for a, b in zip(old, new))


def test_released_models_are_those_that_score(spark, service):
    folder, _ = service
    path = run_dir(spark, "models")

    def scored():
        rows = scoring.scoring_job(spark, folder, ModelStore(spark, folder, path)).collect()
        assert {r.request_id for r in rows} == {7} and len(rows) == 10
        for r in rows:
            want = price_forecast(WEIGHTS[r.model_id], SCALERS[r.model_id], VALUES[r.pos - 50 : r.pos])
            assert r.predicted == pytest.approx(want)
        return {r.model_id for r in rows}

    stages = lambda: {r.model_id: r.stage for r in ModelStore(spark, folder, path).registry().collect()}
    assert scored() == {"old"}
    assert [tuple(r) for r in model_jobs.promote(spark, folder, ModelStore(spark, folder, path)).collect()] == [("AAA", "new", True)]
    assert stages() == {"older": "Production", "old": "Production", "new": "Staging", "only": "Production"} and scored() == {"old"}
    released = model_jobs.release_job(spark, folder, ModelStore(spark, folder, path)).collect()
    assert {tuple(r) for r in released} == {("older", "AAA", "Production", "Archived"), ("old", "AAA", "Production", "Archived"),
                                            ("new", "AAA", "Staging", "Production"), ("only", "BBB", "Production", "Production")}
    assert stages() == {"older": "Archived", "old": "Archived", "new": "Production", "only": "Production"} and scored() == {"new"}
    # Now the old model is the challenger, and it loses.
    again = model_jobs.release_job(spark, folder, ModelStore(spark, folder, path)).collect()
    assert all(r.old_stage == r.new_stage for r in again) and scored() == {"new"}


def test_a_publication_is_seen_as_a_whole_or_not_at_all(spark, service):
    folder, _ = service
    store = ModelStore(spark, folder, run_dir(spark, "models"))
    before = store.registry()
    changed = before.withColumn("stage", before.stage.substr(1, 1))
    broken = store.tensors().selectExpr("model_id", "raise_error('lost')")
    with pytest.raises(Exception, match="lost"):
        store.publish(model_registry=changed, model_tensors=broken)
    assert sorted(store.registry().collect()) == sorted(before.collect())
    store.publish("stages", model_registry=changed)
    store.publish("stages", model_registry=changed.where("model_id = 'new'"))  # takes the place of the one before
    assert {r.model_id: r.stage for r in store.registry().collect()} == {"old": "Production", "older": "Production", "only": "Production", "new": "N"}


def test_backtest_uses_the_newest_model_of_each_day(spark):
    folder = run_dir(spark, "service")
    when = {"first": dt.datetime(2024, 4, 1, 12), "midnight": dt.datetime(2024, 6, 3), "tie-a": dt.datetime(2024, 8, 1, 9), "tie-b": dt.datetime(2024, 8, 1, 9), "bare": dt.datetime(2024, 9, 2)}
    models = [model_row(m, "AAA", 1, 1, "None", at, (40.0 + i, 60.0)) for i, (m, at) in enumerate(when.items())]
    weights = {"first": NEAR, "midnight": FAR, "tie-a": FAR, "tie-b": NEAR}  # "bare" has no stored weights
    prices = write_service(spark, folder, models=models, weights=weights)["AAA"]
    days, want = list(prices.items()), {}
    for i, (day, value) in enumerate(days):
        known = [(at, m) for m, at in when.items() if m in weights and at < dt.datetime.combine(day, dt.time())]
        if i >= 50 and known:
            model = max(known)[1]
            window = [v for _, v in days[i - 50 : i]]
            scaler = (40.0 + list(when).index(model), 60.0)
            want.setdefault(model, []).append((day, (price_forecast(weights[model], scaler, window) - value) ** 2, (window[-1] - value) ** 2))
    got = {r.model_id: r for r in model_jobs.backtest_job(spark, folder).collect()}
    assert got.keys() == want.keys() == {"first", "midnight", "tie-b"}
    for model, rows in want.items():
        r = got[model]
        assert (r.ticker, r.first_date, r.last_date, r.n_days) == ("AAA", rows[0][0], rows[-1][0], len(rows))
        assert (r.rmse, r.last_value_rmse) == pytest.approx([(sum(x[k] for x in rows) / len(rows)) ** 0.5 for k in (1, 2)])


def test_retraining_takes_up_the_weights_of_parents_only(spark, monkeypatch):
    folder, at = run_dir(spark, "service"), dt.datetime(2025, 7, 1)
    models = [model_row(m, t, i, 1, "Production", at, (40.0, 60.0)) for i, (m, t) in enumerate([("parent", "AAA"), ("idle", "BBB")], 1)]
    # A made-up file of 120 days for one of the two tickers.
    rows = [f"{d},{50 + i % 5}.0,1,1,1,1,7" for i, d in enumerate(weekdays(dt.date(2025, 1, 1), 120))]
    lines = [("landing/retrain/AAA/20250617_1.csv", at, n, line) for n, line in enumerate(["Date,Open,High,Low,Close,Adj Close,Volume", *rows], 1)]
    write_service(spark, folder, models=models, weights={"parent": NEAR, "idle": FAR}, landing=lines)
    taken, train = set(), model_jobs.train_models

    def recorded(windows, configs, tensors):
        taken.update(r.model_id for r in tensors.collect())
        return train(windows, configs, tensors)

    monkeypatch.setattr(model_jobs, "train_models", recorded)
    child, = model_jobs.retrain(spark, folder).collect()
    assert taken == {"parent"} and (child.ticker, child.parent_id, child.n_windows) == ("AAA", "parent", 70)
    assert child.mse_before > 0 and child.mse_after > 0
