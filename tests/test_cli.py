"""End-to-end CLI tests, from input files to exports, error reports and stored results."""

from datetime import datetime

import pytest

from loadwright.cli import EXIT_NEEDS_ATTENTION, EXIT_REJECTED, main
from loadwright.config import ConfigError, read_declarations
from loadwright.session import settings
from loadwright.sources.tables import EXPECTED_FILES, LANDED_FILES
from loadwright.tickets import EVENTS_FILE, SALES_FILE
from tests.support import (
    assert_rows_equal,
    make_landed_file_row,
    write_table,
    zip_bytes,
)

SHOP = """
[customers]
file_name = "customers.txt"
columns = { id = { type = "BIGINT", required = true } }

[orders]
file_name = "orders.csv"
delimiter = ","
time_formats = ["d.M.yyyy"]
dist_key = "id"
parents = { customer = "customers" }

[orders.columns]
id = { type = "BIGINT", required = true }
customer = "BIGINT"
placed = "TIMESTAMP_NTZ"
"""


@pytest.fixture
def run(spark, tmp_path, capsys, request):
    """Run a command on the test's own warehouse, check its exit status, and return its output."""

    def run_command(*args, status=0):
        args = [
            "--database",
            request.node.name,
            *args,
            "--warehouse",
            tmp_path / "tables",
        ]
        assert main([str(arg) for arg in args]) == status
        return capsys.readouterr().out

    return run_command


def test_zip_to_reports_end_to_end(run, tmp_path):
    sale = "1\t2\t3\t4\t5\t6\t7\t8\t\t3/9/2008 2:30:00"
    members = {EVENTS_FILE.file_name: "h", SALES_FILE.file_name: f"h\n{sale}\nshort"}
    (tmp_path / "zips").mkdir()
    (tmp_path / "zips/monday.zip").write_bytes(zip_bytes(*members.items()))
    run("chain", tmp_path / "job", "--archives", tmp_path / "zips")
    exported = "".join(
        path.read_text() for path in (tmp_path / "job/export").glob("part-*")
    )
    assert exported == "1|2|3|4|5|6|7|8.00||2008-03-09 02:30:00.000000\n"

    (tmp_path / "more.txt").write_text(f"h\n{sale}\n")
    assert "|loaded|" in run("load-files", "ticket_sales", tmp_path / "more.txt")
    assert "too few fields" in run("errors")
    run("repack", "ticket_sales")
    statement_id = run("sql", "SELECT 'rows: ' || count(*) FROM ticket_sales").strip()
    assert "rows: 2" in run("fetch", statement_id, "--page", 1)
    run("export", "ticket_sales", tmp_path / "job/export", status=EXIT_REJECTED)
    assert "|loaded|0      |1 " in run(
        "load-export", "ticket_sales", tmp_path / "job/export"
    )
    run("load-export", "ticket_sales", tmp_path / "zips", status=EXIT_REJECTED)


def test_load_folders_waits_for_events_file_and_supports_replay_and_rollback(
    spark, run, tmp_path
):
    def run_load_folders(name, status):
        run(
            "--output",
            tmp_path / name,
            "load-folders",
            tmp_path / "inbox",
            status=status,
        )
        rows = spark.read.parquet(str(tmp_path / name)).collect()
        return {row.filename.partition("inbox/")[2]: row for row in rows}

    sales = "h\n" + "1\t2\t3\t4\t5\t6\t7\t8\t\t3/9/2008 2:30:00\n" * 500 + "short"
    files = {
        "day 1/sales_tab.txt": sales,
        "day 1/venue_pipe.txt": "h\n1\nbad\n",
        "day 1/notes.txt": "no data file",
        "day 1/allevents_pipe.txt": "",
        "day 2/sales_tab.txt": sales,
    }
    for name, text in files.items():
        (tmp_path / "inbox" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "inbox" / name).write_text(text)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        first_report = run_load_folders("first", EXIT_NEEDS_ATTENTION)
    assert {
        name: (row.status, row.loaded_rows) for name, row in first_report.items()
    } == {
        "day 1/sales_tab.txt": ("loaded", 500),
        "day 1/venue_pipe.txt": ("failed", 0),
        "day 2/sales_tab.txt": ("waiting", 0),
    }
    assert "|502 " in run("quarantine")

    run("replay", "venues", "--files", tmp_path / "inbox", "--max-errors", 2)
    sales_file_id = first_report["day 1/sales_tab.txt"].file_id
    assert "500" in run(
        "back-out", "ticket_sales", sales_file_id, "--files", tmp_path / "inbox"
    )
    (tmp_path / "inbox/day 2/allevents_pipe.txt").write_text("h\n1|1|1|1")
    assert {
        name: (row.status, row.loaded_rows)
        for name, row in run_load_folders("second", 0).items()
    } == {
        "day 1/sales_tab.txt": ("backed out", 0),
        "day 1/venue_pipe.txt": ("loaded", 1),
        "day 2/sales_tab.txt": ("loaded", 500),
        "day 2/allevents_pipe.txt": ("loaded", 1),
    }


def test_configured_tables_load_and_failed_file_sets_exit_status(spark, run, tmp_path):
    (tmp_path / "shop.toml").write_text(SHOP)
    config_args = ("--tables", tmp_path / "shop.toml")
    customers, orders = read_declarations(tmp_path / "shop.toml").layouts
    files = [
        make_landed_file_row(1, customers, "5"),
        make_landed_file_row(2, orders, "1,5,9.3.2008", "2,6,"),
        make_landed_file_row(3, orders, "3,5,"),
        make_landed_file_row(4, orders, "short"),
    ]
    write_table(tmp_path / "landed_files.parquet", LANDED_FILES, files)
    pending_report = run(
        *config_args,
        "load-with-parents",
        "--data",
        tmp_path,
        status=EXIT_NEEDS_ATTENTION,
    )
    assert "customer" in pending_report
    run(*config_args, "repack", "orders")
    landed_path = tmp_path / "landed_files.parquet"
    assert (
        run(*config_args, "back-out", "orders", 3, "--files", landed_path)
        == "rows removed: 1\n"
    )
    run(*config_args, "load", "--data", tmp_path)
    run(*config_args, "repack", "customers")

    statement_id = run(*config_args, "sql", "SELECT * FROM orders").strip()
    run("--output", tmp_path / "result", "fetch", statement_id)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "result")),
        [(1, 5, datetime(2008, 3, 9), 1, 1)],
    )


def test_missing_file_sets_exit_status_until_it_lands(spark, tmp_path):
    expected_files = [("inbox/a", SALES_FILE.file_name)]
    write_table(tmp_path / "expected_files.parquet", EXPECTED_FILES, expected_files)
    for layout, status in ((EVENTS_FILE, EXIT_NEEDS_ATTENTION), (SALES_FILE, 0)):
        write_table(
            tmp_path / "landed_files.parquet",
            LANDED_FILES,
            [make_landed_file_row(1, layout)],
        )
        assert main(["check-files", "--data", str(tmp_path)]) == status


@pytest.mark.parametrize(
    ("old", "new", "complaint"),
    [
        ("delimiter", "separator", "table orders.*separator"),
        ('"TIMESTAMP_NTZ"', '"MONEY"', "MONEY cannot be loaded"),
        ('customer = "customers"', 'customer = "clients"', "no table named clients"),
        ("{ customer =", "{ buyer =", "no column buyer"),
        ("[orders]", "[orders", "shop.toml"),
    ],
)
def test_invalid_config_raises_descriptive_error(tmp_path, old, new, complaint):
    (tmp_path / "shop.toml").write_text(SHOP.replace(old, new))
    with pytest.raises(ConfigError, match=complaint):
        read_declarations(tmp_path / "shop.toml")


def test_lists_queries_and_rejects_unknown_names(capsys):
    main(["list"])
    assert "top_buyers: Name the ten buyers" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "no_such_query", "--data", "."])
