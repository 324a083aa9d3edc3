"""Encoding equals the tiktoken library's, decoding gives the text back."""

from __future__ import annotations

import os
import random

import pytest
import tiktoken

from rosterflow.llm.byte_bpe import SPLIT_PATTERN, Encoder, encode_and_decode, encode_texts, read_ranks

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def library():
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


def texts():
    """Made-up texts, with long words, rare characters and white space of all kinds."""
    rng = random.Random(5)
    letters = "etaoinshrdluéüñß"
    out = ["", " ", "\n\n  x", "don't we'll", "a" * 3000, "ab" * 700 + "the", "日本語のテキスト", "🙂🙃 ́x", "12345 678", "<|endoftext|>"]
    out += ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    out += ["".join(chr(rng.choice([rng.randint(1, 127), rng.randint(160, 0x2FFF)])) for _ in range(80)) for _ in range(60)]
    return out


def test_ids_equal_the_library(library):
    encoder = Encoder(read_ranks(RANKS))
    for text in texts():
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_tables_with_nulls_and_extra_columns(spark, library):
    rows = [(i, t, "n") for i, t in enumerate([*texts()[:40], None])] + [(None, "x y", "n")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = encode_texts(df, RANKS).collect()
    assert len(got) == len(rows)
    assert all(r.ids == library.encode_ordinary(rows[r.doc_id][1] or "") for r in got if r.doc_id is not None)
    digests = encode_and_decode(df, RANKS)
    assert digests.count() == len(rows) and encode_and_decode(df.limit(0), RANKS).count() == 0
