"""Folder ids of scanned files below folders with globs, spaces and percent signs."""

from __future__ import annotations

import pytest

from logloom.sources.files import log_scan


@pytest.mark.parametrize("name, given", [
    ("in", "in"), ("my in", "my in"), ("a+b 50%", "a+b 50%"), ("in1", "in?"), ("inbox", "in*"), ("in2", "{in2,other}"),
])
def test_folder_ids(spark, tmp_path, name, given):
    for folder in ("7", "eight 8%"):
        (tmp_path / name / folder / "sub").mkdir(parents=True)
        (tmp_path / name / folder / "sub" / "x.log").write_text("a line\n")
    found = log_scan(spark, f"{tmp_path}/{given}", folder_key="delivery").collect()
    assert sorted(r["delivery"] for r in found) == ["7", "eight 8%"]
