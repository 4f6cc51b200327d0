import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from cartwise.llm import packing, tokenizers
from cartwise.llm.jobs import tokenizer_file
from cartwise.session import stage_table
from tests.llm.rows import TEXTS, documents


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_the_library(name, monkeypatch):
    monkeypatch.setattr(tokenizers, "MEMO_WORDS", 500)  # words are forgotten and met again
    pick, library = random.Random(1), Tokenizer.from_file(tokenizer_file(name))
    parts = [*"aB  \n\t'sé,.12日𝄞\xa0　\x1c\x85́", "<|endoftext|>", "  ", "it's", "'re", " the", "Word"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randint(0, 14))) for _ in range(4000)] + [None]
    tokens = tokenizers.Tokens(tokenizer_file(name))
    for i in range(0, len(texts), 500):
        some = texts[i : i + 500]
        ids, offsets = tokens.ids(pa.array(some, pa.string()), end=7)
        want = [[*library.encode(t or "", add_special_tokens=False).ids, 7] for t in some]
        assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:], strict=False)] == want
        assert tokens.counts(pa.array(some, pa.string())).tolist() == [len(w) - 1 for w in want]


def fill(runs, counts, capacity):
    held = {}
    for run in runs:
        assert 0 < sum(length * n for length, n in run.content) <= capacity and run.count > 0
        for length, n in run.content:
            held[length] = held.get(length, 0) + n * run.count
    assert held == {length: n for length, n in counts.items() if n}
    return sum(run.count for run in runs)


@pytest.mark.parametrize("seed", range(6))
def test_plans_hold_every_document_in_few_sequences(seed):
    pick = np.random.default_rng(seed)
    lengths = [pick.integers(1, 101, 3000), pick.integers(30, 60, 500), np.full(700, 34), np.array([100, 1, 1]), pick.integers(51, 101, 300), np.zeros(0, int)][seed]
    counts = {int(k): int(n) for k, n in zip(*np.unique(lengths, return_counts=True), strict=True)}
    used = fill(packing.plan_sequences(dict(counts), 100), counts, 100)
    best_fit = fill(packing.pack_best_fit([], dict(counts), 100), counts, 100)
    assert -(-lengths.sum() // 100) <= used <= best_fit * 1.01 + 1


def test_packed_sequences_hold_all_tokens(spark):
    path, capacity = tokenizer_file("byte_bpe_50k.json"), 64
    pieces = stage_table(packing.cut_documents(documents(spark), path, 2, capacity))
    placed = packing.place_pieces(pieces, capacity)
    rows = placed.collect()
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<i4").tolist() for r in packing.join_sequences(placed).collect()}
    assert sum(map(len, sequences.values())) == sum(r.length for r in rows) and max(map(len, sequences.values())) <= capacity
    library = Tokenizer.from_file(path)
    want = {}
    for doc, text in TEXTS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        first = (len(ids) - 1) % capacity + 1
        for start in [0, *range(first, len(ids), capacity)]:
            part = ids[start : start + (capacity if start else first)]
            want[doc, start, tuple(part)] = want.get((doc, start, tuple(part)), 0) + 1
    for r in rows:
        part = sequences[r.sequence_id][r.offset : r.offset + r.length]
        assert part == np.frombuffer(r.ids, "<i4").tolist()
        want[r.doc_id, r.start, tuple(part)] -= 1
    assert not any(want.values())


def test_no_documents_give_no_sequences(spark):
    pieces = packing.cut_documents(documents(spark, []), tokenizer_file("byte_bpe_50k.json"), 2)
    assert packing.place_pieces(pieces).count() == 0
