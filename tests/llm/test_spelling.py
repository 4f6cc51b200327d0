import random
import re
from collections import Counter

import pytest

from cartwise.llm import spelling
from tests.llm.rows import documents


def one_edit(a: str, b: str) -> bool:
    short, long_ = sorted((a, b), key=len)
    if len(long_) - len(short) > 1 or a == b:
        return False
    i = next((k for k, (x, y) in enumerate(zip(short, long_, strict=False)) if x != y), len(short))
    return short[i + (len(short) == len(long_)) :] == long_[i + 1 :]


@pytest.mark.parametrize("long_list", [50_000, 8])
def test_variants_match_comparing_all_words(spark, monkeypatch, long_list):
    monkeypatch.setattr(spelling, "LONG_LIST", long_list)
    pick = random.Random(2)
    stems = ["".join(pick.choice("abé") for _ in range(pick.randint(5, 9))) for _ in range(60)]
    texts = [(i, " ".join(pick.choice(stems) + pick.choice(["", "", "a", "b", "É"]) for _ in range(60))) for i in range(40)]
    texts += [(90, None), (91, ""), (92, "×÷×÷×, Straße straße STRASSE strase " * 3), (93, ("x" * 3000 + " ") * 3 + ("x" * 3001 + " ") * 7)]
    seen = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: k for w, k in seen.items() if len(w) >= 5 and k >= 3}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(v, key=lambda x: (-n[x], x)) for w, v in near.items() if v}
    form = {w: f for w, f in best.items() if n[f] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    found = spelling.spelling_variants(spelling.words_of(documents(spark, texts)))
    assert sorted(map(tuple, found.collect())) == sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


def test_no_words(spark):
    assert spelling.spelling_variants(spelling.words_of(documents(spark, [(1, None), (2, "a b")]))).count() == 0
