"""Test per-site boilerplate removal against hand-computed results and reference SQL."""

import re

from pyspark.sql.functions import lit, try_parse_url

from sightmill.llm import queries
from sightmill.llm.boilerplate import remove_boilerplate
from tests.llm.corpus import (
    DOCS_WITH_METADATA_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    get_executed_plan,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_same_rows, table, write_table

PAGES_SCHEMA = {"doc_id": "bigint", "source": "string", "text": "string"}


def test_removes_only_lines_repeated_within_same_site(spark, join_route):
    long_page = "\n".join(f"line {i}" for i in range(50_000))
    cases = [
        ((1, "shop", "Menu\nfirst\n\nMenu"), ("first\n", 4, 2)),
        ((2, "shop", " Menu\t\r\nhalf\n\nsecond"), ("half\n\nsecond", 4, 1)),
        ((3, "shop", "Menu"), ("", 1, 1)),
        (
            (4, "shop", f"half\n\n{long_page}\nMenu"),
            (f"half\n\n{long_page}", 50_003, 1),
        ),
        ((5, "shop", "half\n\nmenu"), ("half\n\nmenu", 3, 0)),
        ((None, "shop", None), (None, 0, 0)),
        ((7, "tiny", "Menu\nMenu\nMenu"), ("Menu\nMenu\nMenu", 3, 0)),
        ((8, "tiny", "Menu"), ("Menu", 1, 0)),
        ((9, None, "Foot\nx"), ("x", 2, 1)),
        ((9, None, "Foot\nx"), ("x", 2, 1)),
        ((10, None, "Foot"), ("", 1, 1)),
        ((11, None, ""), ("", 0, 0)),
    ]
    pages = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, [page for page, _ in cases]), "n_lines"
    )
    result = remove_boilerplate(pages, max_ratio=0.5)
    expected = [(page[0], *expected_values) for page, expected_values in cases]
    assert_same_rows(
        result.select("doc_id", "text", "n_lines", "n_removed_lines"), expected
    )
    assert_conflicting_columns_preserved(collect_dicts(result))
    assert not re.search("Python|Pandas|MapInArrow", get_executed_plan(result))


def test_accepts_url_host_as_site(spark):
    rows = [(i, f"https://a.example/{i}", f"Home\npage {i}") for i in range(3)]
    pages = table(spark, PAGES_SCHEMA, [*rows, (3, "https://b.example/", "Home")])
    result = remove_boilerplate(pages, try_parse_url("source", lit("HOST")))
    assert [row.text for row in result.sort("doc_id").collect()] == [
        "page 0",
        "page 1",
        "page 2",
        "Home",
    ]


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    edge_case_rows = [
        {"doc_id": 1, "text": text, "source": source}
        for text in EDGE_CASE_TEXTS * 3
        for source in (None, "a")
    ]
    extra_dirs = [
        write_table(tmp_path / name, "documents", DOCS_WITH_METADATA_SCHEMA, rows)
        for name, rows in [("odd", edge_case_rows), ("no", [])]
    ]
    for data_dir in (sample_dir, *extra_dirs):
        result = queries.boilerplate_free_documents(spark, data_dir)
        assert_matches_sql(result, queries.BOILERPLATE_FREE_DOCUMENTS_SQL, data_dir)
