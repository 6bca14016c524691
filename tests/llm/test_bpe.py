"""Tests for the transducer, BPE merges and end-to-end codec against the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledgerpulse.llm import bpe, queries
from ledgerpulse.llm.bpe_rules import BpeRules
from ledgerpulse.llm.transducer import Transducer, compile_transducer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    sort_rows,
    generate_text,
    table,
    to_sorted_tuples,
)

EDGE_CASE_TEXTS = [
    "it's We'LL don't 'tis x'S 1234 ½² a_b",
    "a  b   c\n\n d \t\r\n e\x1c\x1f f\x85 g    h　      i ​ ",
    "<|startoftext|>a<|endoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>  <|endof",
    "ΟΔΟΣ Σ ǅ ẞ İ Å Å é ́ 한 한 Ꟍ \U00010d50 \U00011935\U00011930",
    "привет мир р с К 日本語のテキスト 👩‍👩‍👧",
    "a" * 700
    + " "
    + "ab" * 33
    + " "
    + "!" * 65
    + " "
    + generate_text(3, 300).replace(" ", ""),
    " ".join(f"a{chr(n)}B {chr(n)}{chr(n)} " for n in range(0x400)),
    *("".join(map(chr, range(start, start + 0x400))) for start in (0, 0x2000, 0x1F400)),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_path(request) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def compiled(directory: Path, entries: dict) -> Transducer:
    (directory / "lexicon").write_bytes(compile_transducer(entries))
    return Transducer(str(directory / "lexicon"))


WORD_STRATEGY = st.lists(st.sampled_from(b"ab\0\xff"), max_size=5).map(bytes)


@settings(deadline=None)
@given(
    st.dictionaries(WORD_STRATEGY, st.lists(st.integers(0, 3), max_size=4).map(tuple)),
    st.lists(WORD_STRATEGY),
)
def test_transducer_accepts_only_lexicon_words(tmp_path_factory, entries, extra_words):
    words = [*extra_words, *entries]
    lexicon = compiled(tmp_path_factory.mktemp("lexicon"), entries)
    accepted, ids = lexicon.translate(pa.array(words, pa.binary()))
    assert accepted.tolist() == [word in entries for word in words]
    assert ids.to_pylist() == [list(entries[word]) for word in words if word in entries]


def test_transducer_shares_states_for_common_suffixes(tmp_path):
    entries = {
        prefix + b"alking": (n, 7, 8)
        for n, prefix in enumerate([b"b", b"t", b"w", b"st"])
    }
    assert compiled(tmp_path, entries).states == len("stalking") + 2


@pytest.mark.parametrize("lexicon_words", [0, 50, 100_000])
def test_codec_matches_reference_for_any_lexicon_size(
    spark, tokenizer_path, lexicon_words
):
    reference = Tokenizer.from_file(tokenizer_path)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:5], generate_text(1, 3000)]
    docs_df = table(spark, enumerate(texts))
    codec = bpe.build_codec(docs_df, tokenizer_path, lexicon_words)
    expected_ids = [
        reference.encode(text, add_special_tokens=False).ids for text in texts
    ]
    encoded_df = bpe.encode(docs_df, codec)
    assert [ids for _, ids in sorted(encoded_df.collect())] == expected_ids
    decoded = [text for _, text in sorted(bpe.decode(encoded_df, codec).collect())]
    assert decoded == [
        reference.decode(ids, skip_special_tokens=False) for ids in expected_ids
    ]
    assert (
        decoded == texts or reference.decoder is None
    ), "a byte-level decoder loses nothing"


def test_decoding_invalid_or_empty_ids_matches_reference(
    spark, no_docs, tokenizer_path
):
    codec = bpe.build_codec(no_docs, tokenizer_path)
    reference = Tokenizer.from_file(tokenizer_path)
    assert bpe.round_trip(no_docs, codec).count() == 0
    rows = [(0, [172, 64, 60_000, -1, None, 127]), (1, []), (2, None)]
    decoded_df = bpe.decode(table(spark, rows, "doc_id long, ids array<int>"), codec)
    assert to_sorted_tuples(decoded_df) == [
        (0, reference.decode([172, 64, 60_000, 127])),
        (1, ""),
        (2, ""),
    ]


def test_merging_very_long_word_matches_reference(tokenizer_path):
    word = "a" * 100_001 + generate_text(1, 30_000).replace(" ", "")
    rules = BpeRules(Path(tokenizer_path).read_text(encoding="utf-8"))
    expected_ids = Tokenizer.from_file(tokenizer_path).encode(word).ids
    assert rules.merge(pa.array([word])).to_pylist() == [expected_ids]


def test_split_preserves_order_across_internal_batches(tokenizer_path):
    rules = BpeRules(Path(tokenizer_path).read_text(encoding="utf-8"))
    chunks = [*(generate_text(seed, 500) for seed in range(60)), *EDGE_CASE_TEXTS, ""]
    expected = [rules.split(pa.array([chunk]))[0].as_py() for chunk in chunks]
    assert rules.split(pa.array(chunks)).to_pylist() == expected
    assert rules.split(pa.array([], pa.string())).to_pylist() == []


def test_rejects_unsupported_tokenizer(tokenizer_path):
    spec = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    with pytest.raises(ValueError, match="NFKD"):
        BpeRules(json.dumps(spec | {"normalizer": {"type": "NFKD"}}))


def compute_token_digests(rows) -> list[tuple]:
    reference = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    encoded = [
        (row[0], reference.encode(row[1] or "", add_special_tokens=False).ids)
        for row in rows
    ]
    return sort_rows(
        (
            doc_id,
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(
                reference.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in encoded
    )


def test_token_digests_query_matches_reference(spark, small_dir, small_texts):
    assert to_sorted_tuples(
        queries.token_digests(spark, small_dir)
    ) == compute_token_digests(small_texts.items())


def test_encodes_edge_case_rows(odd_docs):
    assert to_sorted_tuples(
        queries.encode_documents(odd_docs).drop("packed_ids")
    ) == compute_token_digests(EDGE_CASE_ROWS)
