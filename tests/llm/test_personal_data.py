"""Test PII rules against reference regexes, and bootstrapping. All addresses, numbers and secrets are synthetic."""

import hashlib
import random
import re

import pytest

from sightmill.llm import queries
from sightmill.llm.personal_data import find_personal_data
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_docs_df,
    assign_doc_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, read_records, table, write_table


def digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(digits(value)[::-1])
    )
    return 13 <= len(digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda value: 9 <= len(digits(value)) <= 15),
}


def reference_result(doc_id, text):
    spans = [
        [
            f"{kind}:{match.start()}:{match.end()}"
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        ]
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
    ]
    serialized_spans = ",".join(span for rule_spans in spans for span in rule_spans)
    return (
        doc_id,
        *map(len, spans),
        hashlib.sha256(serialized_spans.encode()).hexdigest(),
        serialized_spans,
    )


def test_base_spans_match_reference_regexes(spark, sample_dir, tmp_path):
    rng = random.Random(15)
    parts = [*"a@.+- ()\n😀é%", "b.co", "1", "25", "256", "007", "1.2.3"]
    parts += ["4111 1111 1111 1111", "+49 30", "555-0100"]
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 a@b.co@c.de x@y.z_w@v.u 4111111111111111@1.2.3.4",
        f"1.2.3.4.5.6.7.8 999.1.1.1.1 {'0' * 40}1.2.3.255 {'9' * 400}.1.1.1 ١.٢.٣.٤",
        "4111-1111-1111-1111, 4111111111111112, 1 4111 1111 1111 1111 +1 (555) 010-0199. +12 34",
        *("".join(rng.choices(parts, k=30)) for _ in range(400)),
        *(row["text"] for row in read_records(sample_dir, "documents")),
        "write to me@example.org, " * 3000,
    ]
    rows = [*assign_doc_ids(texts), (None, texts[8]), (8, texts[8]), (8, texts[9])]
    actual = queries.personal_data_spans(
        spark, write_table(tmp_path, "documents", DOCS_SCHEMA, rows)
    ).collect()
    expected = [reference_result(*row) for row in rows]
    assert_same_rows([row[:6] for row in actual], [row[:6] for row in expected])
    base_spans_by_hash = {row[5]: row[6] for row in expected}
    assert all(
        row.spans == base_spans_by_hash[row.base_sha256]
        for row in actual
        if not row.n_discovered
    )
    assert all(
        set(base_spans_by_hash[row.base_sha256].split(","))
        <= {"", *row.spans.split(",")}
        for row in actual
    )


def test_long_repetitive_input_avoids_excessive_backtracking_and_stack_overflow(spark):
    texts = [
        f"{fragment * 200_000} me@example.org"
        for fragment in ("a", "1", "1 ", "a.", "1a-", "+1")
    ]
    texts += ["a@b" + ".c" * 200_000]
    actual = find_personal_data(make_docs_df(spark, assign_doc_ids(texts))).collect()
    assert [
        [(span.kind, span.end) for span in row.personal_data] for row in actual
    ] == [[("email", len(row.text))] for row in actual]


def test_access_keys_are_detected_only_as_whole_words(spark):
    key = "AKIA" + "MADEUPFORTHETEST"
    texts = [
        f"é {key}.",
        key.replace("AK", "AS"),
        f"X{key}",
        f"{key}X",
        key[:-1],
        "ASIA and AKIA",
    ]
    actual = (
        find_personal_data(make_docs_df(spark, assign_doc_ids(texts)))
        .sort("doc_id")
        .collect()
    )
    spans = [
        [(span.kind, span.start, span.end) for span in row.personal_data]
        for row in actual
    ]
    assert spans == [[("credential", 2, 22)], [("credential", 0, 20)], [], [], [], []]


@pytest.fixture(scope="module")
def phone_book():
    """Return rows where seed numbers follow "call me on", extensions follow "fax:", and local numbers follow both."""
    rng = random.Random(16)
    local_numbers = [f"555-01{number:02d}" for number in range(40)]
    lines = [
        *(f"call me on +44 20 7946 {number:04d}" for number in range(80)),
        *(
            f"{phrase} {number}"
            for number in local_numbers
            for phrase in ("Call me on", "fax:")
        ),
        *(f"fax: 77-88-{number}" for number in range(10, 13)),
        *(f"invoice 2024-{number:04d}" for number in range(60)),
        *["invoice +44 20 7946 0001"] * 50,
        *(f"password={rng.getrandbits(80):020x}" for _ in range(30)),
        f'key "{"0123456789abcdef" * 2}"',
        *(f"badge EMP{number:05d}" for number in range(25)),
    ]
    return assign_doc_ids(
        f"é {' '.join(generate_words(rng, 3))} {line}, {' '.join(generate_words(rng, 3))}"
        for line in lines
    )


def index_spans_by_text(rows):
    spans = (
        (row["text"], span)
        for row in rows
        for span in row["personal_data"]
        if not span["by_rule"]
    )
    return {text[span["start"] : span["end"]]: span for text, span in spans}


def test_bootstrapping_discovers_unseen_identifiers_from_seeds(
    spark, phone_book, join_route
):
    badges = [("employee", f"EMP{number:05d}") for number in range(20)]
    seeds = table(
        spark, {"kind": "string", "value": "string"}, [*badges, (None, "2024-0001")]
    )
    actual = collect_dicts(
        find_personal_data(
            with_conflicting_columns(make_docs_df(spark, phone_book), "personal_data"),
            seeds,
        )
    )
    spans = index_spans_by_text(actual)
    assert {value: span["kind"] for value, span in spans.items()} == {
        **{f"555-01{number:02d}": "phone" for number in range(40)},
        **{f"77-88-{number}": "phone" for number in range(10, 13)},
        **{f"EMP{number:05d}": "employee" for number in range(25)},
        "0123456789abcdef" * 2: "credential",
    }
    assert spans["77-88-10"]["pattern"] == "fax: <>"
    assert 0.7 <= spans["77-88-10"]["confidence"] < spans["555-0100"]["confidence"] < 1
    assert_conflicting_columns_preserved(actual)


def test_single_iteration_learns_only_seed_patterns(spark, phone_book):
    spans = index_spans_by_text(
        collect_dicts(
            find_personal_data(make_docs_df(spark, phone_book), max_iterations=1)
        )
    )
    assert (
        spans["555-0100"]["confidence"] == pytest.approx(80 / (80 + 0.2 * 40 + 3))
        and "77-88-10" not in spans
    )


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(make_docs_df(spark, [])).isEmpty()
