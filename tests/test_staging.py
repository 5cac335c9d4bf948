"""Staging writes exactly the archive members it reports, and only inside the staging directory."""

import random

import pytest

from loadwright.plans.intake.archives import (
    STAGING_PROBLEMS,
    run_pipeline,
    stage_and_create_tables,
)
from loadwright.plans.trial import reopen_warehouse
from loadwright.sources import archive_tasks
from loadwright.sources.archives import (
    extract_members,
    read_archives,
    read_staged_lines,
)
from loadwright.sources.tables import ZIP_ARCHIVES
from loadwright.streaming.intake import read_current_files, stage_by_sender
from loadwright.tickets import EVENTS, EVENTS_FILE, SALES_FILE, TABLES
from tests.support import (
    NEW_YEAR,
    SimulatedCrash,
    assert_rows_equal,
    make_df,
    stop_at_rename,
    zip_bytes,
)


def archives(spark, *contents):
    rows = [
        (n, "a", f"{n}.zip", NEW_YEAR, content)
        for n, content in enumerate(contents, start=1)
    ]
    return make_df(spark, ZIP_ARCHIVES, rows)


def read_files_recursively(folder):
    return {
        str(p.relative_to(folder)): p.read_bytes()
        for p in folder.rglob("*")
        if p.is_file()
    }


def test_stage_and_create_tables_is_idempotent(spark, warehouse, tmp_path):
    # The invalid member names and the corrupt archive are synthetic test data.
    invalid_names = ["../../out", f"{tmp_path}/out", "x" * 300, "docs"]
    members = [
        ("a", "old"),
        *((name, "!") for name in invalid_names),
        ("docs/ü.gz", "raw"),
        ("a", "new"),
    ]
    archives_df = archives(spark, zip_bytes(*members), b"broken")
    for _ in range(2):
        manifest_df = stage_and_create_tables(
            warehouse, archives_df, str(tmp_path / "job")
        )
        assert read_files_recursively(tmp_path) == {
            "job/stage/1/a": b"new",
            "job/stage/1/docs/ü.gz": b"raw",
        }
        assert_rows_equal(
            manifest_df.select("path", "size"),
            [("stage/1/a", 3), ("stage/1/docs/ü.gz", 3)],
        )
    problems = zip(
        [1] * 4, invalid_names, ["unsafe name"] * 2 + ["unusable name", "name clash"]
    )
    assert_rows_equal(
        warehouse.read(STAGING_PROBLEMS), [*problems, (2, None, "unreadable archive")]
    )
    assert all(
        spark.catalog.tableExists(warehouse.qualified(table.name)) for table in TABLES
    )


def test_pipeline_produces_same_export_after_crashes(spark, warehouse, tmp_path):
    members = {
        EVENTS_FILE.file_name: "h\n1|1|1|1",
        SALES_FILE.file_name: "h\n" + "5\t" * 9,
    }
    archives_df = archives(spark, *[zip_bytes(*members.items())] * 2)
    for rename_count in (1, 6):
        with pytest.raises(SimulatedCrash), stop_at_rename(rename_count):
            run_pipeline(warehouse, archives_df, str(tmp_path))
        assert not (tmp_path / "export").exists()
        warehouse = reopen_warehouse(warehouse)
    for _ in range(2):
        assert_rows_equal(
            run_pipeline(warehouse, archives_df, str(tmp_path)).select("salesid"),
            [(5,), (5,)],
        )
    assert warehouse.read(EVENTS).count() == 2


def test_stages_long_paths_and_reports_name_collisions(spark, warehouse, tmp_path):
    long_path = "/".join(["x" * 200] * 16) + "/f"
    members = [(name, name) for name in ("a/b", "a//b", "./c", "c", long_path)]
    stage_and_create_tables(
        warehouse, archives(spark, zip_bytes(*members)), str(tmp_path)
    )
    assert read_files_recursively(tmp_path / "stage/1") == {
        "a/b": b"a//b",
        "c": b"c",
        long_path: long_path.encode(),
    }
    assert_rows_equal(
        warehouse.read(STAGING_PROBLEMS), [(1, n, "name clash") for n in ("a/b", "./c")]
    )


def test_pipeline_ingests_and_exports_overwritten_archive_once(
    spark, warehouse, tmp_path
):
    def run_daily_pipeline():
        archives_df = read_archives(spark, str(tmp_path / "daily.zip"))
        return run_pipeline(warehouse, archives_df, str(tmp_path / "job")).select(
            "salesid"
        )

    def get_staged_inodes():
        return {
            (path, path.stat().st_ino)
            for path in (tmp_path / "job/stage").rglob("*.txt")
        }

    previous_inodes = set()
    for day in (1, 2):
        members = {
            EVENTS_FILE.file_name: "h" * day,
            SALES_FILE.file_name: "h\n" + f"{day}\t" * 9,
        }
        (tmp_path / "daily.zip").write_bytes(zip_bytes(*members.items()))
        assert_rows_equal(run_daily_pipeline(), zip(range(1, day + 1)))
        assert previous_inodes < (previous_inodes := get_staged_inodes())
    assert_rows_equal(run_daily_pipeline(), [(1,), (2,)])
    assert get_staged_inodes() == previous_inodes


@pytest.mark.parametrize("batches", [[[1], [2], [2]], [[2], [1]], [[1, 2]]])
def test_name_collision_resolution_is_independent_of_arrival_order(
    spark, warehouse, tmp_path, batches
):
    older_names = ["./a", "d", "e/x", "same", "y" * 300]
    newer_names = ["a", "d/x", "e", "same"]
    contents = (
        zip_bytes(*((n, f"{n[:4]} {len(names)}") for n in names))
        for names in (older_names, newer_names)
    )
    archives_df = archives(spark, *contents)
    for archive_ids in batches:
        stage_by_sender(
            warehouse,
            archives_df.filter(archives_df.archive_id.isin(archive_ids)),
            str(tmp_path),
        )

    fallback_paths = {
        "./a": "_aside/1-1",
        "d": "_aside/1-2",
        "e/x": "_aside/1-3",
        older_names[4]: "_aside/1-5",
    }
    paths = fallback_paths | {name: f"sender=a/{name}" for name in newer_names}
    assert_rows_equal(
        read_current_files(warehouse).select("member", "path"), paths.items()
    )
    text_by_path = {
        path: f"{name[:4]} {5 if name in fallback_paths else 4}"
        for name, path in paths.items()
    }
    assert read_files_recursively(tmp_path) == {
        path: text.encode() for path, text in text_by_path.items()
    }
    problems = zip([1] * 4, fallback_paths, ["name clash"] * 3 + ["unusable name"])
    assert_rows_equal(warehouse.read(STAGING_PROBLEMS), problems)


def test_large_member_is_extracted_in_chunks(spark):
    content = random.Random(1).randbytes(5 * archive_tasks.CHUNK_BYTES // 2)
    chunks = (
        extract_members(archives(spark, zip_bytes(("a", content))))
        .orderBy("chunk")
        .collect()
    )
    assert [row.chunk for row in chunks] == [1, 2, 3]
    assert b"".join(row.content for row in chunks) == content


def test_large_staged_file_preserves_line_numbers(spark, tmp_path):
    text = "".join(
        f"{n}{ending}"
        for n, ending in enumerate(["\r\n", "\n", "\r"] * 150_000, start=1)
    )
    (tmp_path / "big").write_bytes(text.encode())
    files_df = spark.createDataFrame(
        [(1, "t", len(text), "big")], ["file_id", "table_name", "size", "path"]
    )
    lines_df = read_staged_lines(files_df, str(tmp_path))
    counts = lines_df.selectExpr("count(*)", "count_if(line = line_number)").first()
    assert counts == (450_000, 450_000)


def test_corrupt_archives_are_classified_without_raising():
    rng = random.Random(1)
    valid_zip = zip_bytes(("a", "text " * 50), ("b/ü", "more"))
    statuses = set()
    for _ in range(5000):
        # Simulate corruption by overwriting random bytes.
        corrupt_zip = bytearray(valid_zip)
        for _ in range(rng.randint(1, 3)):
            corrupt_zip[rng.randrange(len(corrupt_zip))] = rng.randrange(256)
        statuses |= {
            row["status"] for row in archive_tasks.tested_members(1, bytes(corrupt_zip))
        }
    assert statuses == {"sound", "corrupt", "unreadable"}
