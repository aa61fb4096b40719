import itertools
import json
import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adtally.llm.bpe import BpeCodec, decode_documents, encode_documents, load_codec
from adtally.llm.bpe_automaton import Merge, TokenAutomaton
from adtally.llm.recipe import PACKING_TOKENIZER, WORD_TOKENIZER
from adtally.llm.tokens import CachedWordEncoder, tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows

WHITESPACE_CHARS = " \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000\u180e"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"aeTé\u0301Σ1.«€あ'",
    "  ",
    "Word",
    "Ёж",
    "\nx",
    "x,",
    "'s",
    "<|endoftext|>",
]


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def apply_merges_sequentially(symbols, merges):
    for left, right, merged in merges:
        merged_symbols = []
        for symbol in symbols:
            if merged_symbols and (merged_symbols[-1], symbol) == (left, right):
                merged_symbols[-1] = merged
            else:
                merged_symbols.append(symbol)
        symbols = merged_symbols
    return list(symbols)


@pytest.fixture(scope="module", params=[WORD_TOKENIZER, PACKING_TOKENIZER])
def both(request):
    path = tokenizer_path(request.param)
    return load_codec(path), Tokenizer.from_file(path)


@pytest.mark.parametrize("seed", range(30))
def test_automaton_matches_sequential_merges(seed):
    rng = random.Random(seed)
    vocab, merges = [(0,), (1,)], []
    while len(merges) < 10:
        left, right = (
            min(rng.randrange(len(vocab)) for _ in range(2)) for _ in range(2)
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append(Merge(left, right, len(vocab)))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(len(vocab), merges)
    for word in itertools.chain.from_iterable(
        itertools.product((0, 1), repeat=length) for length in range(9)
    ):
        assert automaton.encode(word) == apply_merges_sequentially(word, merges)
    for tokens in itertools.product(range(len(vocab)), repeat=2):
        word = vocab[tokens[0]] + vocab[tokens[1]]
        assert automaton.accepts(tokens) == (
            apply_merges_sequentially(word, merges) == list(tokens)
        )


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=8,
    )
)
def test_encode_and_decode_match_reference_tokenizer(both, texts):
    codec, reference = both
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    ids = CachedWordEncoder(codec.splitter, codec.merge).encode(
        pa.array(["skipped", *texts]).slice(1)
    )
    assert ids.to_pylist() == list(map(packed, expected))
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids, skip_special_tokens=False) for token_ids in expected
    ]


def test_encodes_and_decodes_edge_case_documents(spark, both):
    codec, reference = both
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "a"),
        (None, "no id"),
        (99, "many words, " * 20_000),
    ]
    ids = [
        reference.encode(text or "", add_special_tokens=False).ids for _, text in rows
    ]
    decoded_rows = [
        (row[0], reference.decode(token_ids, skip_special_tokens=False))
        for row, token_ids in zip(rows, ids)
    ]
    encoded = encode_documents(
        with_conflicting_columns(create_documents_df(spark, rows, 1)),
        codec,
        with_decoded=True,
    ).toArrow()
    expected = [
        (*row, len(token_ids), packed(token_ids))
        for row, token_ids in zip(decoded_rows, ids)
    ]
    assert_rows(encoded, "doc_id decoded n_tokens ids", expected)
    encoded_df = (
        spark.createDataFrame(encoded)
        .selectExpr("doc_id", "nullif(ids, X'') AS ids")
        .coalesce(1)
    )
    assert_rows(decode_documents(encoded_df, codec), None, decoded_rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(
            create_documents_df(spark, [], 1),
            load_codec(tokenizer_path(WORD_TOKENIZER)),
        ).count()
        == 0
    )


def test_rejects_unsupported_tokenizer_configs():
    config = json.loads(Path(tokenizer_path(WORD_TOKENIZER)).read_text())
    with pytest.raises(ValueError, match="splits at white space"):
        BpeCodec(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="split between words"):
        BpeCodec(json.dumps(config | {"pre_tokenizer": {"type": "WhitespaceSplit"}}))
    with pytest.raises(ValueError, match="two earlier ones"):
        TokenAutomaton(3, [Merge(0, 2, 1), Merge(0, 0, 2)])
