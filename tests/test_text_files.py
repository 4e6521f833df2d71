"""Raw report text files: line numbering across splits and the classic entry point."""

from __future__ import annotations

import os

import pytest
from roadwatch.session import new_work_folder
from roadwatch.sources.text import read_report_text


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write("\n".join(lines) + "\n")


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def test_line_numbers_survive_file_splits(spark):
    folder = _local(new_work_folder(spark, "test-text"))
    lines = [f"{30 * i},7,{50 + i % 50},0,1,0,{i % 100},{5280 * (i % 100)}" for i in range(4000)]
    _write(folder, "a.csv", lines)
    _write(folder, "b.csv", lines[:10])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    try:
        rows = read_report_text(spark, folder)
        got = rows.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in got:
        by_file.setdefault(os.path.basename(r.file_name), {})[r.line_no] = r.line
    assert by_file["a.csv"] == {i + 1: line for i, line in enumerate(lines)}
    assert by_file["b.csv"] == {i + 1: line for i, line in enumerate(lines[:10])}
    assert len({r.line_id for r in got}) == len(got)
    assert "hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()  # no text moves
