"""Test that each pipeline stage applies its filters and that clean documents pass every stage."""

import random

import corpus_pipeline
from sightmill.llm.pieces import decode
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    CONFLICTING_COLUMNS,
    DOCS_WITH_METADATA_SCHEMA,
    SYLLABLES,
    apply_random_edits,
    generate_words,
)
from tests.support import assert_same_rows, write_table


def dataset(data_dir, document_rows, benchmark_rows):
    write_table(data_dir, "benchmark", BENCHMARK_SCHEMA, benchmark_rows)
    return write_table(
        data_dir,
        "documents",
        {**DOCS_WITH_METADATA_SCHEMA, **dict.fromkeys(CONFLICTING_COLUMNS, "string")},
        document_rows,
    )


def test_tokenizes_only_clean_text(spark, piece_model, tmp_path, monkeypatch):
    rng, langs = random.Random(17), list(SYLLABLES)
    clean_texts = {
        doc_id: " ".join(
            generate_words(rng, 150 if doc_id else 20_000, langs[doc_id % 3])
        )
        for doc_id in range(30)
    }
    benchmark_words = generate_words(rng, 30)
    boilerplate = "kaki ruta\n"
    dirty_texts = {
        40: None,
        41: "",
        42: "12 + 34",
        43: "совсем другой язык",
        44: boilerplate,
        45: clean_texts[3],
        46: " ".join(apply_random_edits(rng, clean_texts[6].split(), 1)),
        47: " ".join(
            [*benchmark_words[15:], *generate_words(rng, 80), *benchmark_words[:15]]
        ),
    }
    raw_texts = {
        doc_id: text if doc_id % 3 else boilerplate + text
        for doc_id, text in clean_texts.items()
    }
    rows = [
        {"doc_id": doc_id, "text": text, "lang": langs[doc_id % 3], "source": "a"}
        for doc_id, text in raw_texts.items()
    ]
    rows += [
        {"doc_id": doc_id, "text": text, "source": "a"}
        for doc_id, text in dirty_texts.items()
    ]
    unlabelled_text = " ".join(generate_words(rng, 60, "bb"))
    rows += [rows[-1], {"text": unlabelled_text}]

    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(docs_df) or stage(
            spark, docs_df, data_dir
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    tokens_df = corpus_pipeline.run(
        spark, dataset(tmp_path, rows, [(1, " ".join(benchmark_words)), (None, None)])
    )

    assert [docs_df.count() for docs_df in stage_inputs] == [40, 36, 35, 33, 31]
    assert all(
        dict(docs_df.dtypes) == DOCS_WITH_METADATA_SCHEMA
        for docs_df in stage_inputs[1:]
    )
    assert stage_inputs[-1].where("NOT n_chars <=> length(text)").isEmpty()
    decoded_df = tokens_df.select("doc_id", decode("piece_ids", piece_model))
    assert_same_rows(decoded_df, [*clean_texts.items(), (None, unlabelled_text)])


def test_empty_input_returns_no_rows(spark, piece_model, tmp_path):
    tokens_df = corpus_pipeline.run(spark, dataset(tmp_path, [], []))
    assert tokens_df.isEmpty() and tokens_df.columns == [
        "doc_id",
        "piece_ids",
        "n_pieces",
        "is_lossless",
    ]
