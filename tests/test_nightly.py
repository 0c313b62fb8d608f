"""A nightly run straight after another, with no new input, changes nothing."""

from __future__ import annotations

from cinestar.plans.loads import Warehouse, run_daily
from cinestar.schemas import WAREHOUSE_SCHEMAS
from cinestar.session import new_work_dir
from cinestar.sources.landed import load_sources


def test_second_run_stages_and_appends_nothing(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    root = new_work_dir(spark, "nightly_test")
    first, first_counts = run_daily(spark, source, root)
    wh = Warehouse(spark, root, load_sources(spark, source))
    marks_after_first = sorted(tuple(r) for r in wh.marks().collect())
    second, second_counts = run_daily(spark, source, root)
    assert second.batch_id != first.batch_id
    assert all(rows == 0 for _, rows, _ in second.audit)
    assert all(rows == 0 for _, rows in second_counts)
    assert sorted(tuple(r) for r in wh.marks().collect()) == marks_after_first
    stored = {t: wh.read(t).count() for t in WAREHOUSE_SCHEMAS}
    assert stored == dict(first_counts)
