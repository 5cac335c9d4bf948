"""Split, compressed and multiline files are each loaded exactly once from the file system."""

import gzip
import os
from dataclasses import replace

import pytest

from loadwright.operators import joins
from loadwright.operators.loader import ERROR_LOG, load_paths
from loadwright.session import settings
from loadwright.specs import FileLayout, TableSpec, columns, required
from tests.support import assert_rows_equal

ITEMS = TableSpec(
    "items", required(id="BIGINT") + columns(name="VARCHAR(9)"), "id", "id"
)
ITEMS_FILE = FileLayout("items.txt", ITEMS, fill_missing=True, max_errors=2)


@pytest.mark.parametrize("named_files", [0, 10])
def test_line_numbers_are_preserved_across_file_splits(
    spark, warehouse, tmp_path, monkeypatch, named_files
):
    monkeypatch.setattr(joins, "NAMED_VALUES", named_files)
    lines = ["header", *map(str, range(2, 3000))]
    lines[2500] = "bad"
    (tmp_path / "one large.txt").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "failing.txt").write_text("header\n1\n\nbad\nworse\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        for run_name in ("monday", "monday", "tuesday"):
            load_paths(warehouse, [str(tmp_path)], ITEMS_FILE, run_name)
    assert_rows_equal(
        warehouse.read(ITEMS), [(n, None) for n in range(2, 3000) if n != 2501] * 2
    )
    rejects = [(4, "bad"), (5, "worse"), (2501, "bad")]
    assert_rows_equal(
        warehouse.read(ERROR_LOG).select("line_number", "raw_line"), rejects * 2
    )


def test_compressed_file_loads_and_is_not_reopened(warehouse, tmp_path):
    (tmp_path / "first.txt.gz").write_bytes(gzip.compress(b"header\n1|a\n"))
    load_paths(warehouse, [str(tmp_path)], ITEMS_FILE)
    # Corrupt the file but keep its size and mtime: listings look unchanged, but any read would fail.
    original_stat = (tmp_path / "first.txt.gz").stat()
    (tmp_path / "first.txt.gz").write_bytes(b"x" * original_stat.st_size)
    os.utime(
        tmp_path / "first.txt.gz",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    (tmp_path / "second.txt").write_text("header\n2|b\n")
    assert load_paths(warehouse, [str(tmp_path)], ITEMS_FILE).file_count == 1
    assert_rows_equal(warehouse.read(ITEMS), [(1, "a"), (2, "b")])


def test_overwritten_file_loads_once_per_version(warehouse, tmp_path):
    for content in ("header\n1|a\n", "header\n2|b\n"):
        (tmp_path / "items.txt").write_text(content)
        file_counts = [
            load_paths(warehouse, [str(tmp_path)], ITEMS_FILE).file_count
            for _ in range(2)
        ]
        assert file_counts == [1, 0]
    assert_rows_equal(warehouse.read(ITEMS), [(1, "a"), (2, "b")])


def test_multiline_file_preserves_line_endings(warehouse, tmp_path):
    (tmp_path / "any name").write_bytes(b'header\r\n1|"a\r\n\nb"\r\n2|c')
    for _ in range(2):
        load_paths(warehouse, [str(tmp_path)], replace(ITEMS_FILE, multiline=True))
    assert_rows_equal(warehouse.read(ITEMS), [(1, "a\r\n\nb"), (2, "c")])
