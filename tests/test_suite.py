"""The end-to-end suite: every stored report equals the same report computed
lazily from the shards."""

from __future__ import annotations

from orderlens.plans import suite
from orderlens.plans.master import clean_table
from orderlens.plans.suite import REPORTS, run_report_suite, run_reports
from tests.conftest import scale_dir
from tests.fixtures import write_fixture
from tests.oracle import bag


def test_stored_reports_equal_lazy_reports(spark):
    source = scale_dir("odd")
    summary = {r.report: (r.rows, r.path) for r in run_report_suite(spark, source).collect()}
    assert set(summary) == set(REPORTS)
    clean = clean_table(spark, source, "strict")
    for name, report in REPORTS.items():
        rows, path = summary[name]
        stored = spark.read.parquet(path)
        lazy = report(clean)
        assert stored.columns == lazy.columns, name
        expected = lazy.collect()
        assert rows == len(expected), name
        if name.startswith("approx_"):
            # Approximate quantiles may move with the order in which partial
            # results merge, which differs between the stored and lazy input.
            continue
        assert bag(stored.collect()) == bag(expected), name


def test_reports_do_not_shuffle_the_stored_rows(spark, scratch, monkeypatch):
    plans = {}

    def planned(clean, target, names):
        plans.update({n: REPORTS[n](clean)._jdf.queryExecution().executedPlan().toString() for n in names})
        return run_reports(clean, target, names)

    monkeypatch.setattr(suite, "run_reports", planned)
    rows = run_report_suite(spark, write_fixture(scratch), ["slow_approvals"]).collect()
    assert [(r.report, r.rows) for r in rows] == [("slow_approvals", 1)]
    assert "Exchange" not in plans["slow_approvals"]
