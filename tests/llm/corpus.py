"""Small test corpora. All words, identifiers and corrupted text are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCS_SCHEMA = {"doc_id": "bigint", "text": "string"}
DOCS_WITH_METADATA_SCHEMA = {
    **DOCS_SCHEMA,
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}

SYLLABLES = {
    "aa": "ka ki ku ra ri ru ta ti tu na ni nu sa shi su".split(),
    "bb": "sch ber ung ein lich keit zu ge ver ach ü ä pf st".split(),
    "cc": "ou eau é ment tion ai que è le en oi aux ç ier".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "one",
    "Two  words",
    "ÉCOLE École école 😀 \x00 end x",
    "12 34.",
    "\n\n",
]

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = "key _key _key_ _found _salt _value _kept _clean _language _repeats count rows site kind text_id".split()


def generate_words(rng: random.Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**6)}"
    return words


def assign_doc_ids(
    texts: Iterable[str | None], start_id: int = 0
) -> list[tuple[int, str | None]]:
    return list(enumerate(texts, start_id))


def make_docs_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, DOCS_SCHEMA, rows)


def with_conflicting_columns(docs: DataFrame, *output_cols: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("mine") for name in (*CONFLICTING_COLUMNS, "odd.name", *output_cols)}
    )


def assert_conflicting_columns_preserved(rows: Iterable[dict]) -> None:
    assert all(
        row[name] == "mine"
        for row in rows
        for name in (*CONFLICTING_COLUMNS, "odd.name")
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def words_of(text: str | None) -> list[str]:
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    return re.findall(r"[^ \t-\r]+", lowercased)


def get_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    overlap = (
        len(left & right)
        if 100 * min(len(left), len(right))
        >= threshold_pct * max(len(left), len(right))
        else 0
    )
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def find_connected_components(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[set[int]]:
    """Return each item's connected component as a set of indices, using brute-force pairwise comparison."""
    components = [{index} for index in range(len(items))]
    for left, right in combinations(range(len(items)), 2):
        if components[left] is not components[right] and has_edge(
            items[left], items[right]
        ):
            merged = components[left] | components[right]
            for index in merged:
                components[index] = merged
    return components


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
