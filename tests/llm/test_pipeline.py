"""End-to-end corpus pipeline tests. The documents, email address and benchmark item are synthetic."""

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from effectframe.llm import jobs
from effectframe.llm.tokens import resolve_tokenizer_path
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.llm.corpus import LONG_TEXT, documents, with_colliding_columns, write_table
from tests.llm.plain import generate_words

ITEM = " ".join(generate_words(0, 30, "bra cli dro fle"))


def write_corpus(spark, data_dir, texts):
    """Write the pipeline's input tables for the given texts, duplicating the second document."""
    docs = documents(spark, texts).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    labels = [
        (doc_id, 1, None if doc_id % 2 else 0) for doc_id in range(min(len(texts), 40))
    ]
    write_table(
        data_dir,
        "labels",
        create_local_df(spark, labels, "doc_id long, quality int, toxic int"),
    )
    write_table(
        data_dir,
        "benchmark",
        create_local_df(spark, [(1, ITEM)], "item_id long, text string"),
    )
    return write_table(
        data_dir,
        "documents",
        with_colliding_columns(docs.union(docs.filter("doc_id = 1"))),
    )


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, monkeypatch
):
    clean = [
        *(" ".join(generate_words(seed, 120)) for seed in range(100, 180)),
        LONG_TEXT,
    ]
    pii_text, contaminated_text = (
        " ".join([*generate_words(seed, 100), suffix])
        for seed, suffix in ((1, "jo@example.org"), (2, ITEM))
    )
    low_quality = [
        None,
        "",
        "too short",
        "again and " * 60,
        *(" | ".join(generate_words(seed, 150)) for seed in range(3, 9)),
    ]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            *clean,
            pii_text,
            contaminated_text,
            clean[0],
            f"{clean[50]} more",
            *low_quality,
        ],
    )

    stage_inputs = []

    def capture_input(stage_fn):
        return lambda session, docs, path: stage_inputs.append(
            docs.toArrow()
        ) or stage_fn(session, docs, path)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, capture_input(stage_fn)) for name, stage_fn in corpus_pipeline.STAGES],
    )
    pieces_by_doc = brute_force.group_by(
        sorted(corpus_pipeline.run(spark, data_dir).collect()), "doc_id"
    )
    assert [docs.num_rows - len(clean) for docs in stage_inputs] == [15, 5, 2, 1, 1]
    assert all(docs.schema == stage_inputs[0].schema for docs in stage_inputs)
    assert all(
        doc["n_chars"] == len(doc["text"]) for doc in stage_inputs[-1].to_pylist()
    )

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER))
    ids = (
        np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4")[:-1].tolist()
        for pieces in pieces_by_doc.values()
    )
    assert [*map(tokenizer.decode, ids)] == [
        *clean,
        pii_text.replace("jo@example.org", "[EMAIL]"),
    ]


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).isEmpty()
