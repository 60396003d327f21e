"""Both copies of the audit report hold the verdicts as they are."""

from __future__ import annotations

import datetime as dt

from shelfline.schemas import VERDICTS
from shelfline.session import fresh_path
from shelfline.sources.sinks import read_audit_csv, read_audit_jsonl, write_audit_report


def test_report_copies_equal_the_verdicts(spark):
    rows = [("milk", 0, "PASS", 'says "whole", 1 l', "Milk, whole", "dairy"),
            ("milk", 1, "FAIL", "", " padded ", "dairy,eggs"),
            ("eggs", 0, "UNCLEAR", "two\nlines", "Éggs", "")]
    verdicts = spark.createDataFrame(rows, VERDICTS)
    folder = write_audit_report(verdicts, fresh_path(spark, "report"), dt.datetime(2025, 6, 20, tzinfo=dt.timezone.utc))
    for read in (read_audit_csv, read_audit_jsonl):
        assert sorted(map(tuple, read(spark, folder).collect())) == sorted(rows)
