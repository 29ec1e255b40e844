"""End-to-end tests for the CLI commands, from input tables to output files."""

import pytest

from sightmill.llm.__main__ import COMMANDS, main
from tests.llm.corpus import DOCS_SCHEMA
from tests.support import collect_tuples, write_table


def test_query_command_writes_output(spark, tmp_path):
    data_dir = write_table(tmp_path, "documents", DOCS_SCHEMA, [(1, None)])
    output_dir = str(tmp_path / "result")
    main(["document_fingerprints", "--input", data_dir, "--output", output_dir])
    assert collect_tuples(spark.read.parquet(output_dir)) == [(1, "3::")]


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {query.__name__ for query in COMMANDS} <= set(
        capsys.readouterr().out.split()
    )
