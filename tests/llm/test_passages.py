"""Test repeated passage removal against a brute-force comparison of all paragraphs and sliding windows."""

import random
import re
from collections import defaultdict

from sightmill.llm import joins, queries
from sightmill.llm.passages import remove_repeated_passages
from tests.llm import corpus
from tests.llm.corpus import (
    DOCS_WITH_METADATA_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_dicts,
    make_docs_df,
    apply_random_edits,
    assign_doc_ids,
    generate_words,
    with_conflicting_columns,
)
from tests.support import write_table

PASSAGE_LENGTH = 50


def find_passage_docs_by_word(rows):
    """For each row, map word start offsets to the IDs of documents that share a passage containing that word."""
    windows, paragraphs = defaultdict(list), []
    for row_idx, (doc_id, text) in enumerate(rows):
        text = text if doc_id is not None and text else ""
        starts, words = [
            word.start() for word in re.finditer(r"[^ \t-\r]+", text)
        ], corpus.words_of(text)
        for word_idx in range(len(words) - PASSAGE_LENGTH + 1):
            windows[tuple(words[word_idx : word_idx + PASSAGE_LENGTH])].append(
                (row_idx, starts[word_idx : word_idx + PASSAGE_LENGTH])
            )
        for line in re.finditer(r"[^\n]+", text):
            if (
                len(
                    starts_in_line := [
                        start for start in starts if line.start() <= start < line.end()
                    ]
                )
                >= PASSAGE_LENGTH
            ):
                paragraphs.append(
                    (row_idx, starts_in_line, corpus.get_shingles(line[0], 5))
                )
    components = corpus.find_connected_components(
        paragraphs, lambda left, right: corpus.is_similar(left[2], right[2], 80)
    )
    doc_ids_by_offset = [defaultdict(set) for _ in rows]
    for occurrences in [
        *windows.values(),
        *([paragraphs[i][:2] for i in component] for component in components),
    ]:
        doc_ids = {rows[row_idx][0] for row_idx, _ in occurrences}
        for row_idx, starts in occurrences if len(doc_ids) > 1 else ():
            for start in starts:
                doc_ids_by_offset[row_idx][start] |= doc_ids
    return doc_ids_by_offset


def make_edge_case_rows():
    rng = random.Random(10)

    def make_text(n_words=70):
        return " ".join(generate_words(rng, n_words, "cc"))

    min_length_passage = make_text(50)
    short_passage = make_text(49)
    wrapped_words = generate_words(rng, 80)
    template = generate_words(rng, 200)
    texts = [
        f"{make_text()} {passage} {make_text()}"
        for passage in [min_length_passage, short_passage] * 4
    ]
    texts += [
        f"😀 {' '.join(wrapped_words)}",
        "\n".join(wrapped_words).upper(),
        f"{make_text(20_000)} {min_length_passage}",
        "echo " * 300,
    ]
    for _ in range(25):
        words = [
            f"x{rng.random()}" if i % 45 == 44 else word
            for i, word in enumerate(template)
        ]
        texts.append(
            f"Short shared header\n{' '.join(apply_random_edits(rng, words, rng.choice([0, 0, 6])))}\n{make_text()}"
        )
    texts += [f" {make_text(30)}\n{make_text(30)}\n"] * 3 + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    same_id_text = make_text()
    return [
        *assign_doc_ids(texts),
        (100, same_id_text),
        (100, same_id_text),
        (100, f"{same_id_text} {min_length_passage}"),
        (None, same_id_text),
    ]


def assert_equals_brute_force(actual):
    rows = [(row["doc_id"], row["old_text"]) for row in actual]
    for row, doc_ids_by_offset in zip(actual, find_passage_docs_by_word(rows)):
        text, spans = row["old_text"] or "", row["removed_spans"]
        removed_offsets = {
            offset for span in spans for offset in range(span["start"], span["end"])
        }
        removed_word_starts = {
            word.start()
            for word in re.finditer(r"[^ \t-\r]+", text)
            if word.end() - 1 in removed_offsets
        }
        assert (
            removed_word_starts
            == {
                start
                for start, doc_ids in doc_ids_by_offset.items()
                if min(doc_ids) < row["doc_id"]
            }
            and removed_word_starts <= removed_offsets
        )
        assert row["text"] == (
            row["old_text"]
            and "".join(
                char
                for offset, char in enumerate(text)
                if offset not in removed_offsets
            )
        )
        assert row["n_removed_chars"] == len(removed_offsets) <= row["n_repeated_chars"]
        assert bool(row["n_repeated_chars"]) == bool(doc_ids_by_offset)
        for span in spans:
            assert span["kept_doc_id"] == min(
                min(doc_ids_by_offset[offset])
                for offset in removed_word_starts
                if span["start"] <= offset < span["end"]
            )


def test_removed_spans_match_brute_force_with_oversized_buckets_and_no_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", -1)
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_docs_df(spark, rows).selectExpr("*", "text AS old_text"), "removed_spans"
    )
    actual = collect_dicts(remove_repeated_passages(docs, block_texts=4))
    assert (
        len(actual) == len(rows)
        and 20 < sum(bool(row["removed_spans"]) for row in actual) < 35
    )
    assert_equals_brute_force(actual)
    corpus.assert_conflicting_columns_preserved(actual)


def test_query_matches_brute_force(spark, tmp_path):
    texts = dict(make_edge_case_rows())
    write_table(
        tmp_path,
        "documents",
        DOCS_WITH_METADATA_SCHEMA,
        [{"doc_id": doc_id, "text": text} for doc_id, text in texts.items()],
    )
    actual = collect_dicts(queries.documents_without_repeats(spark, str(tmp_path)))
    assert len(actual) == len(texts)
    assert_equals_brute_force(
        [{**row, "old_text": texts[row["doc_id"]]} for row in actual]
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).isEmpty()
