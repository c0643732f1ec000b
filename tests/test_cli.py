"""End-to-end CLI tests, from importing tables to querying them."""

import pyarrow.parquet as pq
import pytest

from shelfwork.cli import COMMANDS, main
from tests.support import make_df


def test_import_delete_and_query(spark, small_dir, tmp_path, capsys):
    database_dir, requests_dir, output_dir = (
        str(tmp_path / name) for name in ("database", "requests", "result")
    )
    make_df(spark, "delete_request", [(1, None, 5), (2, None, 1)]).write.parquet(
        requests_dir
    )
    main(["import-tables", small_dir, database_dir])
    main(["delete-books", database_dir, requests_dir])
    assert "refused" in capsys.readouterr().out

    main(
        [
            "sql",
            database_dir,
            "SELECT count(*) || ' recent' AS answer FROM recent_books",
        ]
    )
    assert "0 recent" in capsys.readouterr().out
    main(["query", "books_per_year_after", database_dir, "--output", output_dir])
    assert pq.read_table(output_dir).to_pylist() == [
        {"first_publish_year": 2001, "num_books": 1}
    ]


def test_unknown_query_lists_available_queries(spark, small_dir):
    with pytest.raises(SystemExit, match="top_books_by_downloads"):
        main(["query", "nothing", small_dir])


def test_every_command_prints_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"usage: shelfwork {name}" in capsys.readouterr().out
