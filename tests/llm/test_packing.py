import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from effectframe.llm import jobs, tokens
from effectframe.llm.packing import assemble_sequences, pack_pieces
from effectframe.llm.packing_plan import pack_best_fit, plan_packing
from effectframe.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from effectframe.storage.scratch import create_local_df
from tests import brute_force
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    with_colliding_columns,
    write_table,
)


def reference_token_ids(texts, tokenizer_name=jobs.TOKENIZER):
    encodings = Tokenizer.from_file(
        resolve_tokenizer_path(tokenizer_name)
    ).encode_batch([text or "" for text in texts], add_special_tokens=False)
    return [encoding.ids for encoding in encodings]


def assert_contiguous(pieces, capacity):
    for sequence in brute_force.group_by(pieces, "sequence_id").values():
        offsets, lengths = zip(
            *sorted((piece.offset, piece.length) for piece in sequence)
        )
        assert (
            list(offsets) == np.cumsum([0, *lengths[:-1]]).tolist()
            and sum(lengths) <= capacity
        )


def test_caching_word_encoder_matches_reference_tokenizer(monkeypatch):
    monkeypatch.setattr(tokens, "MAX_KNOWN_BYTES", 50_000)
    fragments = [
        *" " * 4,
        *"\n\t.,'sd1é\u00a0\u2003\u3000\x85\x1c🎬",
        ".\n",
        "word",
        "'ll",
        "<|endoftext|>",
    ]
    rng = random.Random(3)
    encoder = tokens._CachingWordEncoder(
        Path(resolve_tokenizer_path(jobs.TOKENIZER)).read_text()
    )
    for _ in range(3):
        texts = ["".join(rng.choices(fragments, k=n % 40)) for n in range(3000)]
        ids, offsets = encoder.encode(pa.array(texts))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(texts)


def test_packing_preserves_all_tokens_and_nearly_fills_sequences(
    spark, sample_dir, tmp_path
):
    texts = [
        *EDGE_CASE_TEXTS,
        *(" a" * n for n in (1022, 1023, 1024)),
        *(doc["text"] for doc in brute_force.table(sample_dir, "documents")),
    ]
    expected = []
    for doc_id, ids in enumerate(reference_token_ids(texts)):
        ids = np.array([*ids, 2], "<u4")
        for piece, end in enumerate(range(len(ids) % 1024 or 1024, len(ids) + 1, 1024)):
            start = max(end - 1024, 0)
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    data_dir = write_table(
        tmp_path, "documents", with_colliding_columns(documents(spark, texts))
    )
    pieces = jobs.pack_documents(spark, data_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == expected
    assert_contiguous(pieces, 1024)
    assert (
        len({piece.sequence_id for piece in pieces})
        <= sum(piece.length for piece in pieces) / 1024 + 3
    )


def test_assembled_sequences_preserve_token_ids_with_alternate_tokenizer(spark):
    texts = ["A short text.", None, "Another, rather longer one."] * 5
    pieces = tokenize_pieces(
        documents(spark, texts), resolve_tokenizer_path("word_bpe_49k.json"), 16, 0
    )
    token_ids = reference_token_ids(texts, "word_bpe_49k.json")
    seen_doc_ids = []
    for sequence in assemble_sequences(pack_pieces(pieces, 16)).collect():
        assert np.frombuffer(sequence.ids, "<u4").tolist() == [
            i for doc_id in sequence.doc_ids for i in (*token_ids[doc_id], 0)
        ]
        seen_doc_ids += sequence.doc_ids
    assert sorted(seen_doc_ids) == list(range(15))


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.sampled_from([1, 2, 5, 1000, 10**12])))
def test_packing_plan_matches_length_histogram(histogram):
    plan = plan_packing(histogram, 30)
    packed_counts = Counter()
    for pattern, n_sequences in plan.items():
        assert 0 < sum(pattern) <= 30 and n_sequences > 0
        packed_counts.update(
            {length: pattern.count(length) * n_sequences for length in pattern}
        )
    assert packed_counts == histogram


def test_packing_plan_outperforms_best_fit_decreasing():
    # The classic worst case: best-fit decreasing needs 11 sequences where the optimum is 9.
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    demand = np.zeros(101, np.int64)
    demand[list(histogram)] = list(histogram.values())
    assert pack_best_fit(Counter(), demand).total() == 11_000
    assert plan_packing(histogram, 100).total() <= 9001


def test_handles_duplicate_and_null_keys_invalid_lengths_and_empty_tables(
    spark, no_broadcast
):
    schema = "doc_id long, piece int, length long"
    pieces = pack_pieces(
        with_colliding_columns(
            create_local_df(spark, [(1, 0, 3), (None, None, 7)] * 4, schema)
        ),
        10,
    ).collect()
    assert_contiguous(pieces, 10)
    assert_colliding_columns_preserved(pieces)
    assert Counter(piece.sequence_id for piece in pieces) == dict.fromkeys(range(4), 2)
    assert_rows_equal(pack_pieces(jobs.document_pieces(documents(spark, [])), 10), [])
    assert_rows_equal(
        pack_pieces(create_local_df(spark, [(1, 0, None)], schema), 10),
        [(1, 0, None, None, None)],
    )
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(create_local_df(spark, [(1, 0, 11)], schema), 10)
