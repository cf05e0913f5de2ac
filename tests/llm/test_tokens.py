"""Compare token counts, byte-pair encoding and the token store with reference libraries run on whole texts."""

import hashlib
import json
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from duebook.llm import bpe, elias_fano, queries, vocabularies
from duebook.llm.token_counts import ChunkedEncoder, count_tokens
from duebook.llm.token_store import LibraryEncoder, TokenStore
from duebook.llm.vocabularies import read_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_pairs,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df, values

FRAGMENTS = [
    *" \n\t\r\xa0'.=▁é漢😀",
    "  ",
    "a",
    "aaaa",
    "the",
    "ing",
    "'s",
    "12",
    "<s>",
    "<|endoftext|>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=60).map(
    "".join
)
SENTENCES = st.lists(
    st.sampled_from([*"    \n\xa0.,?'aàßяΣ1", "the", "ing", "s"]), max_size=80
).map("".join)


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def pieces():
    model = read_vocabulary(queries.PIECE_MODEL)
    return ChunkedEncoder(model), SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def tokenizer(request):
    tokenizer_json = read_vocabulary(request.param)
    return (
        tokenizer_json,
        bpe.BytePairCodec(tokenizer_json),
        Tokenizer.from_buffer(tokenizer_json),
    )


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, st.integers(2, 6), st.integers(0, 9))
def test_chunked_encoding_matches_whole_text_encoding(pieces, text, overlap, extra):
    encoder, reference = pieces
    assert np.concatenate(
        list(encoder.encode(text, 2 * overlap + extra, overlap))
    ).tolist() == reference.encode(text)


def test_overlap_without_stable_boundary_is_widened(pieces):
    encoder, reference = pieces
    text = "start " + "a" * 1001 + " " * 333 + generate_text(200)
    chunks = list(encoder.encode(text, 32, 4))
    assert np.concatenate(chunks).tolist() == reference.encode(text)
    assert len(chunks) > 1 and max(map(len, chunks)) > 32


def test_count_tokens_handles_edge_cases(spark, pieces):
    model = read_vocabulary(queries.PIECE_MODEL)
    counts_df = count_tokens(
        with_conflicting_columns(documents(make_edge_case_pairs())), model
    )
    expected = [
        (doc_id, len((text or "").encode()), len(pieces[1].encode(text or "")))
        for doc_id, text in make_edge_case_pairs()
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)
    assert count_tokens(documents([]), model).count() == 0


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_encoding_and_decoding_match_reference(tokenizer, texts):
    _, codec, reference = tokenizer
    ids, offsets = codec.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected
    assert codec.decode(ids, offsets).to_pylist() == reference.decode_batch(
        expected, skip_special_tokens=False
    )


def test_word_cache_eviction_does_not_change_encoding(tokenizer, monkeypatch):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_WORDS", 40)
    tokenizer_json, _, reference = tokenizer
    codec = bpe.BytePairCodec(tokenizer_json)
    for text in (generate_text(300, seed) for seed in range(3)):
        assert codec.encode(pa.array([text]))[0].tolist() == reference.encode(text).ids


def test_bpe_handles_edge_cases(spark, tokenizer):
    tokenizer_json, _, reference = tokenizer
    encoded_df = bpe.encode(
        with_conflicting_columns(documents(make_edge_case_pairs())),
        tokenizer_json,
        with_decoded=True,
    )
    doc_tokens = [
        (doc_id, reference.encode(text or "").ids)
        for doc_id, text in make_edge_case_pairs()
    ]
    expected = [
        (
            doc_id,
            len(ids),
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False),
        )
        for doc_id, ids in doc_tokens
    ]
    assert Counter(map(tuple, encoded_df.collect())) == Counter(expected)
    assert values(bpe.decode(encoded_df, tokenizer_json)) == values(
        encoded_df, "doc_id", "decoded"
    )
    assert bpe.encode(documents([]), tokenizer_json).count() == 0


def test_decoding_unknown_ids_and_truncated_characters_matches_reference(
    spark, tokenizer
):
    tokenizer_json, _, reference = tokenizer
    ids = [64, 999_999, 172, 65]
    df = make_df("doc_id long, ids binary", [(0, pack_token_ids(ids)), (1, None)])
    assert values(bpe.decode(df, tokenizer_json)) == [
        (0, reference.decode(ids)),
        (1, ""),
    ]


def test_rejects_unsupported_tokenizer(spark):
    definition = json.loads(read_vocabulary(queries.BYTE_TOKENIZER))
    definition["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="plain byte-level"):
        bpe.encode(documents([]), json.dumps(definition).encode())


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 9), min_size=1).map(
        sorted
    )
)
def test_elias_fano_round_trip(numbers):
    encoded = elias_fano.EliasFano(elias_fano.encode(numbers))
    assert list(encoded) == encoded.to_numpy().tolist() == numbers


def test_elias_fano_has_near_optimal_size_and_selects_across_samples():
    offsets = np.cumsum(np.random.default_rng(0).integers(0, 2000, 5000))
    encoded = elias_fano.encode(offsets)
    assert 8 * len(encoded) / 5000 < np.log2(1000) + 2.2
    assert list(elias_fano.EliasFano(encoded)) == offsets.tolist()
    with pytest.raises(ValueError, match="ascending"):
        elias_fano.encode([2, 1])


@pytest.fixture(scope="module", params=["as published", "with tokens across words"])
def byte_level(request):
    definition = json.loads(read_vocabulary(queries.BYTE_TOKENIZER))
    if request.param == "with tokens across words":
        model = definition["model"]
        added_tokens = definition["added_tokens"]
        model["vocab"] |= {token["content"]: token["id"] for token in added_tokens}
        model["vocab"]["aĠ"] = len(model["vocab"])
        model["merges"].insert(
            0, "a Ġ" if isinstance(model["merges"][0], str) else ["a", "Ġ"]
        )
        for token_id, content in enumerate(["g.", "thea"], len(model["vocab"])):
            added_tokens.append({**added_tokens[0], "id": token_id, "content": content})
    tokenizer_json = json.dumps(definition).encode()
    return LibraryEncoder(tokenizer_json), Tokenizer.from_buffer(tokenizer_json)


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(TEXTS | SENTENCES, min_size=1, max_size=4))
def test_wordwise_encoding_matches_reference(byte_level, texts):
    encoder, reference = byte_level
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def reference_token_rows(reference, pairs, end_id):
    offset = 0
    for doc_id, text in sorted(pair for pair in pairs if pair[0] is not None):
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, end_id]
        yield doc_id, offset, len(ids), pack_token_ids(ids)
        offset += len(ids)


@pytest.mark.parametrize("end_id", [0, 70_000])
def test_token_store_returns_edge_case_rows_in_id_order(
    spark, tokenizer, tmp_path, configure, end_id
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    tokenizer_json, _, reference = tokenizer
    pairs = [*make_edge_case_pairs(), (2**62, " ".join(filter(None, EDGE_CASE_TEXTS)))]
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(with_conflicting_columns(documents(pairs)), tokenizer_json, end_id)
    expected = list(reference_token_rows(reference, pairs, end_id))
    assert values(store.read()) == expected
    assert values(store.read([7, -5, 55, 100])) == [
        row for row in expected if row[0] in (7, -5, 100)
    ]
    assert store.read([]).count() == 0


def test_empty_token_store_returns_no_rows(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "store"))
    store.write(documents([]), read_vocabulary(queries.BYTE_TOKENIZER), 0)
    assert store.read().count() == 0


def test_queries_match_reference_libraries(spark, small_data_dir, pieces):
    pairs = values(
        queries.read_table(spark, small_data_dir, "documents"), "doc_id", "text"
    )
    expected_counts = [
        (doc_id, len(text.encode()), len(pieces[1].encode(text)))
        for doc_id, text in pairs
    ]
    assert values(queries.token_counts(spark, small_data_dir)) == [
        (*row, row[2] > 4096) for row in expected_counts
    ]

    expected_rows = reference_token_rows(
        Tokenizer.from_buffer(read_vocabulary(queries.BYTE_TOKENIZER)), pairs, 0
    )
    assert values(queries.stored_tokens(spark, small_data_dir)) == [
        (*row[:3], zlib.crc32(row[3])) for row in expected_rows
    ]

    reference = Tokenizer.from_buffer(read_vocabulary(queries.WORD_TOKENIZER))
    for (doc_id, text), row in zip(
        pairs, values(queries.bpe_round_trip(spark, small_data_dir)), strict=True
    ):
        ids = reference.encode(text, add_special_tokens=False).ids
        contents = (
            pack_token_ids(ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        assert row == (
            doc_id,
            len(ids),
            *(hashlib.sha256(content).hexdigest() for content in contents),
        )


def test_bpe_matches_reference_on_megabyte_long_word():
    tokenizer_json = read_vocabulary(queries.WORD_TOKENIZER)
    word = generate_text(175_000).replace(" ", "")
    ids, _ = bpe.BytePairCodec(tokenizer_json).encode(pa.array([word]))
    assert (
        len(word) > 10**6
        and ids.tolist()
        == Tokenizer.from_buffer(tokenizer_json)
        .encode(word, add_special_tokens=False)
        .ids
    )
