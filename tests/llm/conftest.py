import duckdb
import pytest

from tests.support import assert_rows_equal, get_data_dir


class Corpus:
    """A data directory whose documents and embeddings tables are exposed as DuckDB views."""

    def __init__(self, folder):
        self.dir = str(folder)
        self.duckdb = duckdb.connect()
        for table in ("documents", "embeddings"):
            self.duckdb.read_parquet(f"{folder}/{table}.parquet").create_view(table)

    def column(self, name):
        """Return a column of the documents table as a dict keyed by doc_id."""
        return dict(self.duckdb.sql(f"SELECT doc_id, {name} FROM documents").fetchall())

    def assert_matches(self, df, sql):
        expected = self.duckdb.sql(sql)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


@pytest.fixture(scope="session")
def corpus():
    return Corpus(get_data_dir("sf0.01"))
