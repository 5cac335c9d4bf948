"""Test the archive queries against a pure-Python reference implementation."""

from hashlib import sha256

from loadwright.plans.intake import archives
from loadwright.sources.tables import ZIP_ARCHIVES
from loadwright.streaming.intake import stream_stage_archives
from loadwright.tickets import EVENTS_FILE, LAYOUTS, SALES_FILE
from tests import by_hand
from tests.support import assert_rows_equal


def entries(data):
    return [
        (archive.archive_id, position, entry, content)
        for archive in data.rows(ZIP_ARCHIVES)
        for position, (entry, content) in enumerate(
            by_hand.unpack_archive(archive.content) or [], start=1
        )
    ]


def staged_files(data):
    """Return (archive, name, size, digest) for every staged member, oldest archive first."""
    return [
        (archive, name, len(content), sha256(content).hexdigest())
        for archive in sorted(
            data.rows(ZIP_ARCHIVES), key=lambda a: (a.received_at, a.archive_id)
        )
        for name, content in by_hand.get_staged_members(archive.content).items()
    ]


def test_archive_list_members(spark, data):
    expected = [
        (
            archive_id,
            position,
            entry.filename,
            entry.is_dir(),
            entry.file_size,
            entry.compress_size,
        )
        for archive_id, position, entry, _ in entries(data)
    ]
    assert_rows_equal(archives.archive_list_members(spark, data.dir), expected)


def test_archive_extract_members(spark, data):
    expected = [
        (archive_id, position, entry.filename, 1, content)
        for archive_id, position, entry, content in entries(data)
        if not entry.is_dir()
    ]
    assert_rows_equal(archives.archive_extract_members(spark, data.dir), expected)


def test_archive_integrity_report(spark, data):
    expected = []
    for archive in data.rows(ZIP_ARCHIVES):
        unpacked = by_hand.unpack_archive(archive.content)
        if unpacked is None:
            expected.append((archive.archive_id, "unreadable", *[None] * 5))
            continue
        names = [entry.filename for entry, _ in unpacked if not entry.is_dir()]
        corrupt_count = sum(
            content is None for entry, content in unpacked if not entry.is_dir()
        )
        expected.append(
            (
                *(
                    archive.archive_id,
                    "corrupt" if corrupt_count else "sound",
                    len(names),
                    corrupt_count,
                ),
                sum(map(by_hand.is_unsafe, names)),
                len(names) - len(set(names)),
                sum(layout.file_name not in names for layout in LAYOUTS),
            )
        )
    assert_rows_equal(archives.archive_integrity_report(spark, data.dir), expected)


def test_setup_stage_and_create_tables(spark, data):
    expected = [
        (archive.archive_id, name, f"stage/{archive.archive_id}/{name}", *metadata)
        for archive, name, *metadata in staged_files(data)
    ]
    assert_rows_equal(archives.setup_stage_and_create_tables(spark, data.dir), expected)


def test_stage_files_accounts_for_every_member(spark, data):
    members_df = archives.stage_files(spark, data.dir)
    staged_df = members_df.filter("refusal IS NULL").select(
        "archive_id", "member", "size", "sha256"
    )
    assert_rows_equal(
        staged_df,
        [(archive.archive_id, *metadata) for archive, *metadata in staged_files(data)],
    )
    assert members_df.count() == sum(
        not entry.is_dir() for _, _, entry, _ in entries(data)
    )


def test_archive_to_export(spark, data):
    expected = []
    for archive in data.rows(ZIP_ARCHIVES):
        members = by_hand.get_staged_members(archive.content)
        sales = by_hand.read_records(
            members.get(SALES_FILE.file_name, b"").decode(), SALES_FILE
        )
        if (
            EVENTS_FILE.file_name in members
            and sum(bool(sale.code) for sale in sales) < 100
        ):
            expected += [sale.row for sale in sales if not sale.code]
    assert_rows_equal(archives.archive_to_export(spark, data.dir), expected)


def test_stream_stage_archives(spark, data):
    latest_files = {
        (a.sender, name): (a.archive_id, *metadata)
        for a, name, *metadata in staged_files(data)
    }
    assert_rows_equal(
        stream_stage_archives(spark, data.dir),
        [(*k, *v) for k, v in latest_files.items()],
    )
