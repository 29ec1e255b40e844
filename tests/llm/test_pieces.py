"""Test encoding against SentencePiece and a reference BPE implementation, and test round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import col, xxhash64

from sightmill.llm import queries
from sightmill.llm.hashing import STEP, mix64
from sightmill.llm.pieces import decode, encode, encode_and_verify, encode_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_dicts,
    make_docs_df,
    assign_doc_ids,
    get_executed_plan,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_records, table

_rng = random.Random(6)
TEXTS = [
    *EDGE_CASE_TEXTS,
    "The quick brown fox;\r\n\tdef  __init__(self):    return 1234",
    "   leading and trailing   ",
    "<s> </s> <unk> <0x41> 日本語のテキスト Ａ ﬁ 𓀀 \U0010ffff",
    "a" * 150 + " " * 70 + "=" * 90 + "international" * 9,
    *("".join(_rng.choices("the rain  ß語😀.\n", k=60)) for _ in range(30)),
]


@pytest.fixture(scope="module")
def model(piece_model):
    return piece_model


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{queries.PIECE_MODEL_FILE}"
    )


def reference_bpe_ids(processor, text, key, dropout):
    text = f" {text}".replace(" ", "▁") if text else ""
    boundaries = list(range(len(text) + 1))
    dropped_merges = set()
    while candidates := [
        (-processor.get_score(piece_id), *merge)
        for merge in zip(boundaries, boundaries[1:], boundaries[2:])
        if merge not in dropped_merges
        and (piece_id := processor.piece_to_id(text[merge[0] : merge[2]]))
    ]:
        _, start, split, end = min(candidates)
        merge_key = (
            key + (start + 1) * int(STEP) + (split - start << 16) + end - split
        ) % 2**64
        if mix64(np.array([merge_key], np.uint64))[0] >> 32 < int(dropout * 2**32):
            dropped_merges.add((start, split, end))
        else:
            boundaries.remove(split)
    pieces = [text[start:end] for start, end in zip(boundaries, boundaries[1:])]
    token_groups = (
        (
            [piece]
            if processor.piece_to_id(piece)
            else [f"<0x{byte:02X}>" for byte in piece.encode()]
        )
        for piece in pieces
    )
    return [processor.piece_to_id(token) for tokens in token_groups for token in tokens]


def test_ids_match_sentencepiece_without_dropout(spark, model, library, sample_dir):
    texts = [*TEXTS, *(row["text"] for row in read_records(sample_dir, "documents"))]
    actual = collect_dicts(
        encode_documents(make_docs_df(spark, assign_doc_ids(texts)), model, dropout=0)
    )
    assert [row["piece_ids"] for row in actual] == [
        None if text is None else library.encode(text) for text in texts
    ]


@pytest.mark.parametrize(
    "dropout, side_by_side", [(0.1, 48), (0.5, 48), (0.5, 0), (1, 48)]
)
def test_dropout_matches_reference_bpe(spark, model, library, dropout, side_by_side):
    key = col("doc_id")
    ids = encode("text", model, key, dropout, side_by_side)
    for text, key_hash, actual in (
        make_docs_df(spark, assign_doc_ids(TEXTS[1:]))
        .select("text", xxhash64(key), ids)
        .collect()
    ):
        assert actual == reference_bpe_ids(library, text, key_hash, dropout)
        assert library.decode(actual) == text


def test_segmentations_decode_to_original_text(spark, model):
    texts = [
        *TEXTS,
        "a literal ▁ sign▁",
        " ".join(generate_words(random.Random(7), 100_000, "cc")),
        "ha" * 100_000,
    ]
    encoded_df = encode_documents(
        with_conflicting_columns(
            make_docs_df(spark, assign_doc_ids(texts)), "piece_ids"
        ),
        model,
        dropout=0.3,
    )
    actual = collect_dicts(encoded_df.withColumn("decoded", decode("piece_ids", model)))
    assert [
        row["decoded"] for row in actual
    ] == texts and "Exchange" not in get_executed_plan(encoded_df)
    assert_conflicting_columns_preserved(actual)


def test_encode_and_verify_returns_same_ids_and_flags_invalid_utf8(spark, model):
    docs_df = make_docs_df(spark, assign_doc_ids(TEXTS)).union(
        spark.sql("SELECT -1, string(X'61FF')")
    )
    actual = collect_dicts(encode_and_verify(docs_df, model, seed=3).drop("text"))
    assert [row.pop("is_lossless") for row in actual] == [True] * len(TEXTS) + [False]
    assert actual == collect_dicts(
        encode_documents(docs_df, model, seed=3).drop("text")
    )


def test_segmentations_vary_by_seed_and_document_but_not_by_partitioning(spark, model):
    docs_df = make_docs_df(
        spark,
        [
            (doc_id, "unbelievable international considerations " * 9)
            for doc_id in (1, 1, 2, None)
        ],
    )

    def collect_segmentations(df, seed):
        return {
            (row.doc_id, tuple(row.piece_ids))
            for row in encode_documents(df, model, seed=seed).collect()
        }

    baseline = collect_segmentations(docs_df, 0)
    assert (
        baseline == collect_segmentations(docs_df.repartition(3), 0)
        and len(baseline) == 3
    )
    assert len({ids for _, ids in baseline | collect_segmentations(docs_df, 1)}) == 6


def test_decode_handles_special_invalid_and_null_ids(spark, model, library):
    hello_id = library.piece_to_id("▁Hello")
    lead_byte_id = library.piece_to_id("<0xE2>")
    rows = [
        ([1, hello_id, 2],),
        ([None, -5, 10**6, hello_id, hello_id],),
        ([lead_byte_id],),
        ([],),
        (None,),
    ]
    actual = (
        table(spark, {"ids": "array<int>"}, rows).select(decode("ids", model)).collect()
    )
    assert [text for (text,) in actual] == ["Hello", "Hello Hello", "�", "", None]


def test_query_is_lossless_and_handles_empty_input(spark, model, sample_dir):
    assert (
        queries.document_pieces(spark, sample_dir)
        .where("is_lossless AND n_pieces > 0")
        .count()
        == 1000
    )
    assert queries.verify_round_trips(make_docs_df(spark, []), model).isEmpty()
