"""The batch registration cycle: result against the line-by-line model, and
resuming after a stop in the middle."""

import glob
import shutil

import pytest

from seatwise.plans import cycle, jobs
from tests import sequential_model as model


def test_cycle_resumes_after_a_stop(spark, data_dir, scratch_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    out = f"{scratch_dir}/cycles"

    def stopped(*args):
        raise RuntimeError("stopped for the test")

    real_step = cycle._requests_step
    monkeypatch.setattr(cycle, "_requests_step", stopped)
    with pytest.raises(RuntimeError):
        cycle.run_registration_cycle(spark, root, out, "v1")
    assert cycle.published(spark, f"{out}/v1") is None
    monkeypatch.setattr(cycle, "_requests_step", real_step)
    base = cycle.run_registration_cycle(spark, root, out, "v1")
    info = cycle.published(spark, base)
    assert info is not None
    assert len(glob.glob(f"{out}/v1/steps/1_catalog-*")) == 1      # the catalog step was not redone
    report = sorted(map(tuple, spark.read.parquet(info["report"]).collect()), key=str)
    assert report == sorted(map(tuple, jobs.registration_cycle(spark, root).collect()), key=str)

    # The model, run on the catalog the cycle loaded, gives the same final report.
    catalog_dir = glob.glob(f"{out}/v1/steps/1_catalog-*")[0].replace("file:", "")
    model_root = f"{scratch_dir}/model_root"
    shutil.copytree(catalog_dir, model_root)
    for feed in ("add_drop_feed", "grade_feed"):
        shutil.copy(f"{root}/{feed}.parquet", f"{model_root}/{feed}.parquet")
    rows, _, _ = model.add_drop(model_root)
    rows, _ = model.grades(model_root, rows)
    counts = {}
    for (c, t, s) in rows:
        counts[(c, t)] = counts.get((c, t), 0) + 1
    offerings = model.read(model_root, "course_offerings").drop_duplicates()
    expected = sorted(((int(r.term_code), r.course_id, counts.get((r.course_id, int(r.term_code)), 0))
                       for r in offerings.itertuples()))
    got = sorted((r.term_code, r.course_id, r.total_enrollment) for r in jobs.registration_cycle(spark, root).collect())
    assert got == expected
