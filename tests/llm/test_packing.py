"""Every token id lands in exactly one place, sequences are full, and ids equal the tokenizer library's."""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
from tokenizers import Tokenizer

from rosterflow.llm.packing import GROUP_TOKENS, TIERS, Packer, WordEncoder, pack_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def texts():
    """Made-up texts: odd white space, other scripts, combining marks, special tokens, very long words."""
    rng = random.Random(3)
    words = ["The", "don't", "naïve", "ÉCOLE", "x²", "éa", "日本語", "<|endoftext|>", "12,5%", "ſt", "İ", "a b", "🙂", "ing's"]
    out = ["", " \n ", "x" * 5000, "́a", "A\u0085b\x1cc"]
    return out + [" ".join(rng.choice(words) + rng.choice(["", ".", "\n", "\t!"]) for _ in range(rng.randint(1, 900)))
                  for _ in range(150)]


def test_pieces_give_back_every_document(spark):
    library = Tokenizer.from_file(PATH)
    rows = [(i, t, "c") for i, t in enumerate(texts())] + [(900, None, "c"), (901, None, "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset string").repartition(3)
    pieces = pack_documents(df, PATH).collect()
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for key, text, _ in rows:
        own = sorted(by_doc[key], key=lambda p: p.start)
        ids = [i for p in own for i in p.ids]
        assert ids == library.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        assert all(p.doc_tokens == len(ids) for p in own)
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == list(np.cumsum([0] + [p.length for p in own])[:-1])
        total = sum(p.length for p in own)
        assert total == own[0].sequence_length <= 2048 and total & (total - 1) == 0


def test_step_groups_are_full_across_tasks(spark):
    """Made-up texts in many tasks: all groups but the last of each length hold the same number of tokens."""
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices(["one", "two", "three"], k=rng.randint(1, 3000)))) for i in range(900)]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(16)
    steps = {}
    for p in pack_documents(df, PATH, with_ids=False).collect():
        own = steps.setdefault(p.step_group, [p.sequence_length, 0])
        assert own[0] == p.sequence_length
        own[1] += p.length
    partial = [size for size, tokens in steps.values() if tokens != GROUP_TOKENS]
    assert len(partial) == len(set(partial)) and len(steps) > 2 * len(partial)


def test_short_documents_stay_in_short_windows():
    packer, rng = Packer(), random.Random(1)
    made = [s for n in range(4000) for s in packer.add(n, np.zeros(rng.randint(1, 3000), np.uint32))]
    made += [*packer.pack(), *packer.pack(last=True)]
    assert all(sum(len(p[2]) for p in pieces) == size for size, pieces in made)
    assert sum(size in TIERS for size, _ in made) > 0.99 * len(made)
    assert {size for size, _ in made} >= set(TIERS)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), PATH).count() == 0


def test_known_words_take_bounded_memory():
    encoder = WordEncoder(PATH)
    tracemalloc.start()
    for first in range(0, 240_000, 40_000):
        text = " ".join(f"w{n}" for n in range(first, first + 40_000)).encode()
        encoder.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    encoder.hasher = None
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 25_000_000


def test_words_stay_known_over_many_others():
    """Made-up words: after 150,000 distinct ones, few of the first 50,000 are split again, and their ids are the same."""
    encoder, split = WordEncoder(PATH), []
    parts = encoder.parts
    encoder.parts = lambda text: split.append(text.count("\n") + 1) or parts(text)
    ids = []
    for first in (0, 50_000, 100_000, 0):
        split.clear()
        text = " ".join(f"w{n}" for n in range(first, first + 50_000)).encode()
        ids.append(encoder.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]))[0])
    assert sum(split) < 15_000
    assert np.array_equal(ids[0], ids[3])
