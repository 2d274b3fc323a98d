"""Test BPE encoding and decoding against the tokenizers library and brute-force merging."""

import hashlib
import json
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curvewright.llm import bpe, queries
from curvewright.llm.texts import Texts
from tests.llm import corpus
from tests.support import make_df

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\u00a0\u2003\u3000\u200b\ufeff\x00",
    *"aAbs1'.,!éΣςİßǅ漢\u0301\u0323\u212b\U0001f600",
    *[
        "'ll",
        "'S",
        "the",
        "  ",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
    ],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    ),
    min_size=1,
)


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


@pytest.fixture(scope="module", params=["word_bpe_49k", "byte_bpe_50k"])
def codec_and_library(request):
    path = vocabulary(request.param)
    return bpe.Codec(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 1), max_size=30), st.permutations(range(6)))
def test_priority_queue_merge_matches_brute_force(symbols, ranks):
    pairs = [(0, 0), (0, 1), (1, 0), (2, 2), (3, 0), (0, 4)]
    merges = {pair: (rank, 2 + i) for i, (pair, rank) in enumerate(zip(pairs, ranks))}
    expected = list(symbols)
    while candidates := [
        (merges[pair], i)
        for i, pair in enumerate(zip(expected, expected[1:]))
        if pair in merges
    ]:
        (_, merged), position = min(candidates)
        expected[position : position + 2] = [merged]
    rules = [(*pair, merges[pair][1]) for pair in sorted(merges, key=merges.get)]
    assert bpe.MergeRules(rules, n_symbols=8).apply(symbols) == expected


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(codec_and_library, texts):
    codec, tokenizer = codec_and_library
    ids = codec.encode(Texts.of(pa.array(texts)))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        tokenizer.decode(seq, False) for seq in expected
    ]


def test_word_cache_eviction_does_not_change_token_ids(codec_and_library, monkeypatch):
    monkeypatch.setattr(bpe, "MEMORY_BYTES", 1000)
    (codec, tokenizer), text = (
        codec_and_library,
        corpus.generate_text(1, 500) + "ab" * 20_000,
    )
    assert codec.encode(Texts.of(pa.array([text]))).to_pylist() == [
        tokenizer.encode(text).ids
    ]


def test_round_trip_preserves_edge_case_rows_and_collision_columns(spark):
    path = vocabulary("byte_bpe_50k")
    rows = corpus.make_edge_case_rows()
    encoded_df = bpe.encode(
        corpus.with_collision_columns(corpus.make_documents_df(spark, rows)), path
    )
    decoded_rows = bpe.decode(encoded_df, path).collect()
    corpus.assert_collision_columns_preserved(decoded_rows)
    assert [row.decoded for row in decoded_rows] == [text or "" for _, text in rows]
    assert all(row.n_tokens == len(row.ids) for row in decoded_rows)


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(spark, "ids array<int>", [(None,), ([0, None, -1, 10**6, 1],)])
    decoded_df = bpe.decode(ids_df, vocabulary("word_bpe_49k"))
    assert [row.decoded for row in decoded_df.collect()] == ["", '! "']


def test_encode_handles_empty_input(spark):
    assert (
        bpe.encode(
            corpus.make_documents_df(spark, []), vocabulary("word_bpe_49k")
        ).collect()
        == []
    )


def test_rejects_unsupported_tokenizer_config():
    spec = json.loads(Path(vocabulary("word_bpe_49k")).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="supported"):
        bpe.Codec(json.dumps(spec | {"model": spec["model"] | {"byte_fallback": True}}))


def test_token_digests_job_matches_reference_tokenizer(spark, sample_dir):
    tokenizer = Tokenizer.from_file(vocabulary("word_bpe_49k"))
    expected = []
    for row in corpus.table(sample_dir, "documents").to_pylist():
        ids = tokenizer.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(text.encode()).hexdigest() for text in texts)
        expected.append((row["doc_id"], len(ids), *digests))
    assert sorted(queries.token_digests(spark, sample_dir).collect()) == sorted(
        expected
    )
