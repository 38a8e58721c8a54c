"""Repeated imports of a growing folder; all files are made up for the test."""

from __future__ import annotations

import shutil

import pytest

from pagemill.sources import output_files
from pagemill.sources.output_files import import_files, imported


def add(folder, files):
    for name, content in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)


def test_every_run_reads_only_new_files(spark, tmp_path, monkeypatch):
    folder, root = tmp_path / "in", str(tmp_path / "out")
    add(folder, {"a b%.json": b'{"a": 1}', "deep/er/c.json": b'{"c": "\xc3\xa9"}', "empty.json": b"", "cut.json": b'{"a',
                 "odd.json": b'{"x": "\xff"}', ".part": b"{}", "same.json": b'{"a": 1}'})
    assert import_files(spark, str(folder), root, "one") == 6
    first = {r.path: r for r in imported(spark, root).collect()}
    assert set(first) == {"a b%.json", "deep/er/c.json", "empty.json", "cut.json", "odd.json", "same.json"}
    assert {p for p, r in first.items() if r.error} == {"empty.json", "cut.json"} == {p for p, r in first.items() if not r.readable}
    assert import_files(spark, str(folder), root, "two") == 0
    read = []
    whole = output_files.read_files
    monkeypatch.setattr(output_files, "read_files", lambda files, at: read.extend(r.path for r in files.collect()) or whole(files, at))
    add(folder, {"deep/new.json": b"[]", "empty.json": b"{}"})
    assert import_files(spark, str(folder), root, "three") == 1 and read == ["deep/new.json"]
    now = {r.path: r for r in imported(spark, root).collect()}
    assert now.pop("deep/new.json").run == "three" and now == first
    assert len(first) == imported(spark, root).count() - 1


def test_a_stopped_run_loses_and_repeats_nothing(spark, tmp_path, monkeypatch):
    folder, root = tmp_path / "in", tmp_path / "out"
    add(folder, {f"{i}.json": b"{}" for i in range(40)})
    monkeypatch.setattr(output_files, "TASK_BYTES", output_files.OPEN_BYTES * 4)
    import_files(spark, str(folder), str(root), "one")
    parts = sorted((root / "files" / "readable=true").glob("*.parquet"))
    assert len(parts) > 4
    # As if the run had stopped while its files were being moved into the table.
    for part in parts[::2]:
        shutil.move(part, tmp_path)
    left = {r.path for r in imported(spark, str(root)).collect()}
    assert 0 < len(left) < 40
    assert import_files(spark, str(folder), str(root), "two") == 40 - len(left)
    rows = imported(spark, str(root)).collect()
    assert len(rows) == len({r.path for r in rows}) == 40 and {r.path for r in rows if r.run == "one"} == left


def test_nothing_to_import(spark, tmp_path):
    (tmp_path / "in").mkdir()
    assert import_files(spark, str(tmp_path / "in"), str(tmp_path / "out"), "one") == 0
    assert imported(spark, str(tmp_path / "out")).count() == 0
    with pytest.raises(Exception):
        import_files(spark, str(tmp_path / "missing"), str(tmp_path / "out"), "one")
