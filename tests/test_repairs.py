"""Repair of rejected lines against the same rules in plain Python."""

from __future__ import annotations

import re
import unicodedata

import pytest

from roadwatch.plans import repairs
from roadwatch.schema import REPORT_LINE_SCHEMA
from roadwatch.session import new_work_folder


def values(line):
    """The eight values of a valid line, else None."""
    fields = line.rstrip(",").split(",")
    good = len(fields) == 8 and all(re.fullmatch("[+-]?[0-9]+", f) and -(2**31) <= int(f) < 2**31 for f in fields)
    return tuple(map(int, fields)) if good else None


def mended(line):
    fields = []
    for field in line.replace(";", ",").split(","):
        field = field.strip(' \t\r"')
        field = "".join(str(unicodedata.decimal(c)) if unicodedata.category(c) == "Nd" else c for c in field)
        fields.append(re.sub(r"\A([+-]?[0-9]+)\.0+\Z", r"\1", field))
    return ",".join(fields)


def check(spark, lines):
    table = new_work_folder(spark, "test-repairs")
    repairs.repair_rejected_lines(spark, lines, table)
    rejected = [r for r in lines.collect() if values(r.line) is None]
    expected = {(r.line_id, r.file_name, r.line_no, *v) for r in rejected if (v := values(mended(r.line)))}
    found = [tuple(r) for r in repairs.recovered_reports(spark, table).collect()]
    assert len(found) == len(expected) and set(found) == expected
    lost = repairs.final_rejects(spark, table).select("line_id", "line").collect()
    assert {tuple(r) for r in lost} == {(r.line_id, r.line) for r in rejected} - {
        (r.line_id, r.line) for r in rejected if values(mended(r.line))}
    return table, {f[0] for f in found}


def test_faults(spark):
    # Damaged lines, made up for this test.
    texts = [
        "1,2,3,4,5,6,7,8", "1,2,3,4,5,6,7,8\r", "1;2;3;4;5;6;7;8;;", '"1", 2 ,\t3,4,5,6,7,8', "1.0,2.000,+3.0,4,5,6,7,-8.0",
        "١,２,𝟛,4,5,6,7,8", "٩٩٩٩٩٩٩٩٩٩٩,2,3,4,5,6,7,8", "1.5,2,3,4,5,6,7,8", "1.,2,3,4,5,6,7,8", "1,2,3,4,NA,6,7,8",
        "1,2,3,,5,6,7,8", "1,2,3,4,5,6,7", "1,2,3,4,5,6,7,8,9", "", ";;;", '"', "1 2,2,3,4,5,6,7,8", "½,2,3,4,5,6,7,8",
        "1,2,3,4,5,6,7,8\n", "x" * 30_000, "1,2,3,4,5,6,7,8; ", '"1,2,3,4,5,6,7,8"', '1" .0,2,3,4,5,6,7,8',
    ]
    lines = spark.createDataFrame([(k, "a.csv", k + 1, t) for k, t in enumerate(texts)], REPORT_LINE_SCHEMA)
    assert check(spark, lines)[1] == {1, 2, 3, 4, 5, 20, 21}
