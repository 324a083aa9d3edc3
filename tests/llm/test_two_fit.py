"""Whole documents in few sequences: every id once, ids equal to the tokenizer library's, hardly any padding."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from rosterflow.llm.two_fit import LONG_TEXT, ByteEncoder, Places, documents_in_few_sequences, fill_one, pack_whole_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def library():
    tokenizer = Tokenizer.from_file(PATH)
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def texts():
    """Made-up texts: odd white space, other scripts, special tokens as text, very long words."""
    rng = random.Random(3)
    words = ["The", "don't", "naïve", "ÉCOLE", "x²", "日本語", "<|endoftext|>", "12,5%", " ", "　 ", "🙂", "ing's"]
    return ["", " \n ", "x" * 9000, "A\u0085b\x1cc", "  two  blanks  "] + [
        "".join(rng.choice(words) + rng.choice([" ", "  ", ".", "\n", "\t!"]) for _ in range(rng.randint(1, 900)))
        for _ in range(150)]


def check(pieces, documents, encode):
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == set(documents)
    for key, text in documents.items():
        ids = [*encode(text), 0]
        own = sorted(by_doc[key], key=lambda p: p.piece)
        assert [p.piece for p in own] == list(range(-(-len(ids) // 2048)))
        assert all(p.length == 2048 for p in own[1:])
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert sum(p.length for p in own) == len(ids)
        for p in own:
            assert p.ids_crc32 == zlib.crc32(np.array(ids[p.start:p.start + p.length], "<u4"))
            assert "ids" not in p or p.ids == ids[p.start:p.start + p.length]
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert sum(p.length for p in own) <= 2048
    return len(by_sequence)


def test_pieces_give_back_every_document(spark):
    rows = [(i, t, "c") for i, t in enumerate(texts())] + [(900, None, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, number string").repartition(5)
    check(pack_whole_documents(df, PATH).collect(), {r[0]: r[1] for r in rows}, library())


def test_stored_documents_need_hardly_more_than_their_tokens(spark, sf0001):
    documents = {r.doc_id: r.text for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    pieces = documents_in_few_sequences(spark, sf0001).collect()
    assert check(pieces, documents, library()) <= 1.02 * sum(p.length for p in pieces) / 2048 + 1


def test_rows_without_an_id_or_with_the_same_one_and_an_empty_table(spark):
    df = spark.createDataFrame([(None, "a b"), (None, "a b"), (4, "c"), (4, "")], "doc_id long, text string")
    assert sorted((p.length, p.offset) for p in pack_whole_documents(df, PATH).collect()) == [(1, 8), (2, 6), (3, 0), (3, 3)]
    assert pack_whole_documents(df.limit(0), PATH).count() == 0


def test_long_texts_are_encoded_in_parts():
    text = " ".join(f"word{i % 977}  x" for i in range(LONG_TEXT // 4))
    assert ByteEncoder(PATH).encode(text).tolist() == [*library()(text), 0]


def test_two_documents_replace_the_shortest_one():
    waiting = np.bincount([60, 30, 22, 17], minlength=101)
    assert fill_one(waiting, 100) == {60: 1, 22: 1, 17: 1}  # 60 + 30 leaves 10; 60 + 22 + 17 leaves 1


def test_equal_fillings_at_once_match_one_sequence_after_another():
    rng = np.random.default_rng(5)
    for _ in range(20):
        counts = np.bincount(rng.integers(1, 65, rng.integers(1, 400)), minlength=65)
        left, fillings = counts.copy(), []
        while left.any():
            fillings.append(fill_one(left.copy(), 64))
            for length, copies in fillings[-1].items():
                left[length] -= copies
        places = Places(counts, 64)
        lengths = np.repeat(np.arange(65), counts)
        number = np.concatenate([np.arange(c) for c in counts])
        sequence, offset = places.of(lengths, number)
        assert places.sequences == len(fillings)
        assert [dict(zip(*np.unique(lengths[sequence == n], return_counts=True))) for n in range(len(fillings))] == fillings
        covered = np.zeros((len(fillings), 64), int)
        for length, row, at in zip(lengths, sequence, offset):
            covered[row, at:at + length] += 1
        assert covered.max() == 1
