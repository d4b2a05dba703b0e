"""Table designs for undescribed files, on small made-up files."""

from __future__ import annotations

import pytest
from kiln.plans.common import current
from kiln.sources import table_designs

HEADER = "id,size,,Size"
FILES = [
    ("b.csv", 1, [HEADER, "1,2,x,", "2,2,yy,true", "too,short"]),
    ("a/a.csv", 1, ["old"]),
    ("a/a.csv", 2, ["\ufeff" + HEADER + "\r", "3,2.5,zzz,FALSE\r"]),
    ("keyless.csv", 1, ["when,n", "2026-01-01 00:00:00,7", "2026-01-01 00:00:00,7"]),
    ("empty.csv", 1, ["only"]),
    ("broken.csv", 1, ['a "b', "1"]),
    ("notes.txt", 1, ["id"]),
]
DESIGNS = {
    ("a/a.csv", 1): ("id", "NUMBER(38,0)", False, True, 2, 3),
    ("a/a.csv", 2): ("size", "FLOAT", False, False, 2, 3),
    ("a/a.csv", 3): ("", "VARCHAR(3)", False, True, 2, 3),
    ("a/a.csv", 4): ("Size", "BOOLEAN", True, False, 2, 3),
    ("keyless.csv", 1): ("when", "TIMESTAMP_NTZ", False, False, 1, 2),
    ("keyless.csv", 2): ("n", "NUMBER(38,0)", False, False, 1, 2),
    ("empty.csv", 1): ("only", "VARCHAR(1)", False, False, 1, 0),
}


def by_column(rows):
    return {(r.path, r.position): tuple(r)[3:] for r in rows}


def test_column_names():
    assert table_designs.column_names(["a", "A", "a_2", "", "column_4"]) == ["a", "A_2", "a_2_2", "column_4", "column_4_2"]
