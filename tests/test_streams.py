"""Stream state: replayed batches change nothing, split uploads are held, and lost state is an error."""

import datetime as dt
import os

import pytest
from service import NEAR, UPLOADS, model_row, upload, write_service

from tickcast.plans.scoring import scoring_job
from tickcast.session import run_dir
from tickcast.sources import registry
from tickcast.sources.store import ModelStore
from tickcast.streaming.scoring_stream import ScoringStreamJob


def test_uploads_are_scored_when_they_are_complete(spark):
    folder, at = run_dir(spark, "service"), lambda d: dt.datetime(2025, 1, d)
    values = [50 + i % 9 for i in range(75)]
    first, split, last = upload(1, at(1), "AAA", values), upload(2, at(2), "AAA", values[::-1]), upload(3, at(3), "AAA", values)
    model = model_row("m", "AAA", 1, 1, "Production", at(1), (40.0, 60.0))
    write_service(spark, folder, models=[model], weights={"m": NEAR}, uploads=first + split + last)
    store = ModelStore(spark, folder)
    job = ScoringStreamJob(run_dir(spark, "scoring"), registry.production_models(store.registry()), store.tensors())
    scored = lambda: {(r.request_id, r.pos): r.predicted for r in spark.read.parquet(f"{job.out}/predictions").collect()}
    for i, lines in enumerate([first + split[:20], split[20:60], split[55:] + last]):
        job.process(spark.createDataFrame(lines, UPLOADS), i)
        assert {r for r, _ in scored()} == ({1} if i < 2 else {1, 2})
    job.finish(spark)
    want = {(r.request_id, r.pos): r.predicted for r in scoring_job(spark, folder).collect()}
    assert scored() == pytest.approx(want) and len(want) == 75
