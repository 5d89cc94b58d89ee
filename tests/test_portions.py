"""Tasks that group or rank get a bounded number of rows, so their memory does not grow with the table."""

from __future__ import annotations

import datetime as dt

import pytest

from shopframe.functions import portions
from shopframe.operators import sales_audits, sales_reports
from shopframe.sources.tables import order_lines
from tests.conftest import table_dir
from tests.test_plans import plan


@pytest.mark.parametrize("report", [sales_audits.exact_duplicate_rows, sales_audits.redelivered_line_dedup,
                                    sales_reports.product_summary])
def test_partitions_follow_the_rows(spark, monkeypatch, report):
    monkeypatch.setattr(portions, "ROWS_PER_TASK", 100)
    lines = order_lines(spark, table_dir("sf0.001"))
    text = plan(report(lines))
    assert f", {1 + lines.count() // 100}), REPARTITION_BY_NUM" in text
    below = text[text.rindex("REPARTITION_BY_NUM"):]
    assert "Aggregate" not in below
