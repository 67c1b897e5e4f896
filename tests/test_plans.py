"""Physical-plan properties: pruning on stored tables, no Python in batch reports."""

from __future__ import annotations

import tempfile

import pytest
from netlens.plans import firewall as fwp
from netlens.plans import ids as idp
from netlens.sources.store import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [fwp.top_sources, fwp.kpis, fwp.url_category_pivot, idp.top_talkers,
                                 idp.host_breakdown, idp.dns_by_protocol_sources])
def test_batch_reports_run_without_python(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decode_skips_lines_without_the_record_type(spark, small_dir):
    plan = _plan(fwp.threat_table(spark, small_dir))
    assert "instr(line" in plan and "THREAT" in plan


def test_stored_top_sources_equal_the_raw_line_job(spark, small_dir):
    assert fwp.stored_top_sources(spark, small_dir).collect() == fwp.top_sources(spark, small_dir).collect()
