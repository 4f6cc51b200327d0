import re
import struct
import time
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cartwise.llm import compression_quality, decontamination, html_text, piece_sampling, private_data, quality_rules, repeated_passages, simhash, token_counts, token_files
from cartwise.llm.html_blocks import block_features, read_blocks
from cartwise.llm.jobs import tokenizer_file
from tests.llm.rows import PASSAGE, TEXTS, documents, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def same_rows(found, expected):
    key = lambda row: tuple((x is not None, x) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(map(tuple, expected), key=key)


def test_repeated_passages_match_counting_all_windows(spark):
    seen = Counter(tuple(w[i : i + 35]) for _, t in TEXTS for w in [WORD.findall(t or "")] for i in range(len(w) - 34))
    expected = []
    for doc, text in TEXTS:
        w = WORD.findall(text or "")
        gone = {k for i in range(len(w) - 34) if seen[tuple(w[i : i + 35])] > 1 for k in range(i, i + 35)}
        expected.append((doc, " ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    same_rows(repeated_passages.remove_repeated(documents(spark)).collect(), expected)


def reference_fingerprint(text: str | None) -> int:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 4]), 42) for i in range(max(1, len(w) - 3))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_comparing_all_pairs(spark):
    texts = [(i, words(120, 3) + " " + words(i % 7, i)) for i in range(60)] + [(100 + i, words(5 + i, i)) for i in range(40)]
    texts += [(i, t) for i, t in TEXTS if i != 9]
    prints = [(i, reference_fingerprint(t)) for i, t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (prints[a][1] ^ prints[b][1]).bit_count() <= 4 and group[a] != group[b]:
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in set(group)}
    found = simhash.near_duplicates(documents(spark, texts))
    same_rows([(r.doc_id, r.fingerprint % 2**64, r.component_id) for r in found.collect()], [(i, p, least[g]) for (i, p), g in zip(prints, group, strict=True)])
    kept = simhash.drop_near_duplicates(documents(spark, texts))
    assert kept.count() == len(set(group)) and kept.columns == documents(spark).columns


def test_long_posting_lists_give_the_same_groups(monkeypatch):
    pick = np.random.default_rng(1)
    one = lambda: np.uint64(1) << pick.integers(0, 64, 400).astype(np.uint64)
    values = np.unique(np.concatenate([np.uint64(0x1234567890ABCDEF) ^ one() ^ one(), pick.integers(0, 2**63, 200).astype(np.uint64)]))
    roots = []
    for limit in (60, 10_000):
        monkeypatch.setattr(simhash, "LONG_LIST", limit)
        forest = simhash._Forest(len(values))
        simhash.index_and_link(values, np.arange(len(values)), [255 << 8 * i for i in range(8)], 4, forest)
        roots.append(forest.root.tolist())
    assert roots[0] == roots[1]


def test_token_counts_and_cache(spark, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = [(i, len((t or "").encode()), n := len(library.encode(t or "", add_special_tokens=False).ids), n > 1024) for i, t in TEXTS]
    for _ in range(2):  # the second time from the cache
        same_rows(token_counts.count_tokens(documents(spark), path, f"{scratch}/cache").collect(), expected)
    assert spark.read.parquet(f"{scratch}/cache").count() == len({t or "" for _, t in TEXTS})


def test_token_files_round_trip(spark, scratch):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = [(i, t) for i, t in TEXTS if i is not None and i != 4]
    token_files.write_token_files(documents(spark, texts), f"{scratch}/tokens", path, 2)
    expected, start = [], 0
    for doc, text in sorted(texts, key=lambda x: x[0]):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))))
        start += len(ids)
    same_rows(token_files.read_token_digests(spark, f"{scratch}/tokens").collect(), expected)
    same_rows(token_files.read_token_index(spark, f"{scratch}/tokens").collect(), [e[:3] for e in expected])


def test_sampled_pieces_decode_exactly_and_repeat(spark):
    model = tokenizer_file("piece_bpe_32k.model")
    coded = piece_sampling.decode_pieces(piece_sampling.sample_pieces(documents(spark), model), model).collect()
    assert all((r.text or "") == r.decoded for r in coded)
    again = piece_sampling.sample_pieces(documents(spark).repartition(5), model).collect()
    same_rows([(r.doc_id, r.text, r.pieces) for r in again], [(r.doc_id, r.text, r.pieces) for r in coded])
    verified = piece_sampling.sample_pieces(documents(spark).withColumn("row key", F.lit(1)), model, verify=True).collect()
    assert all(r.lossless for r in verified)
    same_rows([(r.doc_id, r.text, r.pieces) for r in verified], [(r.doc_id, r.text, r.pieces) for r in coded])
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert library.decode(next(r.pieces for r in coded if r.doc_id == 2)) == dict(TEXTS)[2]


def test_only_pieces_that_go_on_take_room_in_the_trie():
    vocabulary = piece_sampling.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    assert vocabulary.step.any(axis=1).all() and len(vocabulary.step) < len(vocabulary.piece)


def test_sampled_pieces_follow_the_weights():
    vocabulary = piece_sampling.load_vocabulary(tokenizer_file("piece_bpe_32k.model"))
    n, text = 40_000, b" the"
    ids, offsets = piece_sampling.sample(piece_sampling.Lattices(vocabulary), pa.array(["the"] * n), np.arange(n), 0)
    found = Counter(tuple(ids[a:b].tolist()) for a, b in zip(offsets, offsets[1:], strict=False))
    by_text = {raw: i for i, raw in enumerate(vocabulary.raw) if i > 258}

    def paths(rest: bytes):
        if not rest:
            yield ()
        for k in range(1, len(rest) + 1):
            if rest[:k] in by_text:
                yield from ((by_text[rest[:k]], *p) for p in paths(rest[k:]))

    weight = {p: np.exp(vocabulary.log_weight[list(p)].sum()) for p in paths(text)}
    for path, w in weight.items():
        assert found[path] / n == pytest.approx(w / sum(weight.values()), abs=0.01)


def test_quality_rules_match_plain_counts(spark):
    found = {(r.doc_id, r.n_words): r for r in quality_rules.apply_rules(documents(spark)).collect()}
    for doc, text in TEXTS:
        text = text or ""
        w, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
        windows = Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))
        repeated = {k for i in range(len(w) - 4) if windows[tuple(w[i : i + 5])] > 1 for k in range(i, i + 5)}
        r = found[doc, len(w)]
        assert (r.word_chars, r.n_symbols) == (sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and r.kept <= (not r.base_failed)


def test_compression_classifier_tells_held_out_texts_apart(spark):
    junk = lambda i: " ".join(w + "***" for w in words(60, i).split())
    docs = documents(spark, [(i, words(60, i) if i % 2 else junk(i)) for i in range(400)] + TEXTS[7:9])
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(300)] + [(None, 1, 0), (5, None, 0)], "doc_id long, quality int, toxic int")
    scored = compression_quality.fit_classifier(docs, labels).score(docs).filter("doc_id >= 300 or text is null or text = ''").collect()
    assert len(scored) == 102 and all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in scored if r.doc_id >= 300]) > 0.95
    with pytest.raises(ValueError):
        compression_quality.fit_classifier(docs, labels.filter("quality = 1"))


def test_contaminated_documents_are_found_despite_edits(spark):
    item = PASSAGE.split()
    edited = " ".join([*item[:9], "new", *item[10:30], *item[33:]])
    far = " ".join(x if i % 2 else "other" for i, x in enumerate(item))
    docs = documents(spark, [*TEXTS, (20, f"x {edited} y"), (21, far), (22, PASSAGE.upper())])
    bench = spark.createDataFrame([(1, PASSAGE), (2, None), (None, PASSAGE), (3, "too short")], "item_id long, text string")
    found = decontamination.find_contaminated(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.distance) for r in found} >= {(2, 1, 0), (3, 1, 0), (20, 1, 4)}
    assert {r.doc_id for r in found} <= {2, 3, 20, 22}
    assert decontamination.find_contaminated(docs, bench.limit(0)).count() == 0


def test_every_copy_with_the_most_edits_allowed_is_found(spark):
    # Items and their edited copies are made up for this test.
    pick = np.random.default_rng(5)
    items = [[f"w{i}x{k}" for k in range(15 + i % 45)] for i in range(450)]
    copies = []
    for item in items:
        gone = set(pick.choice(len(item), len(item) // 5, replace=False).tolist())
        copies.append(" ".join("other" if k in gone else w for k, w in enumerate(item)))
    bench = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = decontamination.find_contaminated(documents(spark, list(enumerate(copies))), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(len(items))}


def test_a_copy_without_its_ends_is_found_between_other_texts(spark):
    item = [f"w{i}" for i in range(40)]
    texts = [(1, words(80, 2)), (2, " ".join(item[4:-4])), (3, words(80, 3))]
    bench = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = decontamination.find_contaminated(documents(spark, texts).coalesce(1), bench).collect()
    assert [(r.doc_id, r.distance) for r in found] == [(2, 8)]


def test_short_items_are_found_as_exact_copies(spark):
    docs = documents(spark, [(1, "so who wrote the Iliad then"), (2, "who wrote the other Iliad"), (3, "Iliad")])
    bench = spark.createDataFrame([(1, "Who wrote the Iliad?"), (2, "Iliad"), (3, "?")], "item_id long, text string")
    pairs = lambda **options: {(r.doc_id, r.item_id, r.start) for r in decontamination.find_contaminated(docs, bench, **options).collect()}
    assert pairs() == {(1, 1, 1), (1, 2, 4), (2, 2, 4), (3, 2, 0)}
    assert pairs(least_words=4) == {(1, 1, 1)}


def test_personal_data_and_telling_terms(spark):
    # All addresses, numbers and the person's name are made up for this test.
    texts = ["a@b.co_c@d.org 001.2.3.255.9 1.2.3.400", "4111 1111-1111 1111, 4111111111111112 𝄞 +1 (499) 555-6503", "", None]
    texts += [f"{w} ask Zacharias or desk@shop.example about {w}" for w in ("alpha", "beta", "gamma", "delta")]
    docs = documents(spark, list(enumerate(texts)))
    found = {r.doc_id: r.all for r in private_data.find_private_data(docs).select("doc_id", private_data.list_spans(*private_data.PATTERNS, "term").alias("all")).collect()}
    assert found[0] == "email:0:6,email:6:14,ip:15:26"
    assert found[1] == "card:0:19,phone:40:57"
    assert found[2] == found[3] == ""
    assert "term:10:19" in found[4]
    clean = {r.doc_id: r.text for r in private_data.sanitise(docs).collect()}
    assert clean[1] == "[CARD], 4111111111111112 𝄞 [PHONE]" and clean[3] is None and "Zacharias" not in clean[4]


def test_names_spelled_in_an_address_are_replaced_and_other_words_of_its_text_stay(spark):
    # The addresses and names are made up for this test.
    common = [f"please ask about number {i} today" for i in range(60)]
    texts = ["please ask Zacharias about quaint zacharias.desk@shop.example today", *["please ask Quentin about number today"] * 5, *common]
    clean = [r.text for r in private_data.sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert clean == ["please ask [TERM] about quaint [EMAIL] today", *texts[1:]]


def test_terms_match_judging_every_pair(spark):
    # The addresses and words are made up for this test.
    pick = np.random.default_rng(5)
    rows = []
    for i in range(300):
        person = int(pick.integers(0, 25))
        used = [f"common{chr(97 + c)}" for c in pick.integers(0, 9, 6)] + [f"rare{chr(97 + c // 26)}{chr(97 + c % 26)}" for c in pick.integers(0, 400, 2)]
        rows.append(" ".join([*used, *([f"friend{chr(97 + person)}", f"anna{person}@shop.example"] if i % 4 == 0 else []), *(["Anna"] if i == 8 else [])]))
    texts = set(rows)
    has = {t: set(re.findall("[a-z]+", re.sub(r"\S+@\S+", " ", t.lower()))) - {"common", "rare", "friend"} for t in texts}
    values = {t: set(re.findall(r"\S+@\S+", t)) for t in texts}
    telling = set()
    for value in set().union(*values.values()):
        holders = [t for t in texts if value in values[t]]
        p = len(holders) / (len(texts) + 1)
        for term in set().union(*(has[t] for t in holders)):
            both, n = sum(term in has[t] for t in holders), sum(term in h for h in has.values())
            shares = [(both - 1 + p / 2) / (n - 0.5), *([(both + p) / (n + 1)] if term in re.findall("[a-z]+", value.split("@")[0]) else [])]
            telling |= {term} if any(1 - np.log(s) / np.log(p) >= 0.8 for s in shares) else set()
    assert "anna" in telling and 3 < len(telling) < 60
    found = private_data.find_private_data(documents(spark, list(enumerate(rows)))).select("doc_id", "term").collect()
    for r in found:
        assert {s.value.lower() for s in r.term} == has[rows[r.doc_id]] & telling


def test_telling_terms_are_replaced_wherever_they_stand(spark):
    # The address and names are made up for this test.
    far = "please ask about it today " * 20
    texts = [*[f"desk@shop.example {far}Bo Zacharias {i}" for i in range(3)], "ask Zacharias today", *[f"please ask about it today {i}" for i in range(60)]]
    clean = [r.text for r in private_data.sanitise(documents(spark, list(enumerate(texts)))).orderBy("doc_id").collect()]
    assert clean == [*[f"[EMAIL] {far}[TERM] [TERM] {i}" for i in range(3)], "ask [TERM] today", *texts[4:]]


PAGE = """<!DOCTYPE html><title>no</title><header><a href=/>Home</a></header><nav><ul><li><a href="/a">One<li><a>Two</a></ul></nav>
<div class='cookie-notice'>We use cookies</div><article><h1>A &amp; B</h1><!-- <p>no</p> --><p>First <b>bo</b>ld&nbsp;text<br>goes   on
<p>Second one.<script>var t="</p>";</script></p></article><section class="comments"><p>I liked this a lot, thank you for it.</p></section><footer>&copy; us</footer>"""


def test_main_text_of_pages(spark):
    assert [b.text for b in read_blocks(PAGE)][5:8] == ["First bold text goes on", "Second one.", "I liked this a lot, thank you for it."]
    pages = spark.createDataFrame([(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (None, "<nav>menu</nav>", "x")], "page_id long, html string, text string")
    model = html_text.train_labeller([words(200, 1), words(30, 2)], pages=1500)
    found = {r.page_id: r.text for r in html_text.extract_text(pages, model).collect()}
    assert found == {1: "A & B First bold text goes on Second one.", 2: "", 3: "", None: ""}


def test_labeller_gradients_match_finite_differences():
    model = html_text.BlockLabeller(3)
    model.weights = {k: v.astype(np.float64) for k, v in model.weights.items()}
    pick = np.random.default_rng(0)
    pages = [pick.normal(size=(n, html_text.FEATURES)).astype(np.float32) for n in (4, 2)]
    labels = [np.array([1, 0, 0, 1]), np.array([0, 1])]

    def loss() -> float:
        odds = model._both(pages)[-1]
        return float(np.mean([np.log1p(np.exp(-(2 * y - 1) * odds[t, i])) for i, page in enumerate(labels) for t, y in enumerate(page)]))

    for name, gradient in model.gradients(pages, labels).items():
        at, step = (0,) * gradient.ndim, 1e-2
        model.weights[name][at] += step
        up = loss()
        model.weights[name][at] -= 2 * step
        assert gradient[at] == pytest.approx((up - loss()) / (2 * step), abs=2e-4)
        model.weights[name][at] += step


def test_empty_tables(spark, scratch):
    docs = documents(spark, [])
    model = tokenizer_file("piece_bpe_32k.model")
    token_files.write_token_files(docs, f"{scratch}/none", tokenizer_file("word_bpe_49k.json"), 2)
    results = [repeated_passages.remove_repeated(docs), simhash.near_duplicates(docs), quality_rules.apply_rules(docs), private_data.sanitise(docs), piece_sampling.sample_pieces(docs, model)]
    results += [token_counts.count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/counts"), token_files.read_token_digests(spark, f"{scratch}/none")]
    assert [r.count() for r in results] == [0] * len(results)


@pytest.mark.parametrize(
    "page, texts",
    [
        ('<p title="5" tall">Hello</p>', ["Hello"]),
        ("<p title=it's>One</p><p>Two isn't</p>", ["One", "Two isn't"]),
        ("a<svg width=1 />b<svg><path/></svg >c", ["a", "bc"]),
        ("<script>x</scripty></script foo>seen<!-->too<!-- not --!>", ["seentoo"]),
        ("1 < 2 <3 <b", ["1 < 2 <3"]),
        (None, []),
    ],
)
def test_broken_tags_are_read_as_a_browser_does(page, texts):
    assert [b.text for b in read_blocks(page)] == texts


@pytest.mark.parametrize("piece", ['<a href="x ', "<a href='x", "<script ", "<!--", "</x ", "<svg /", "<p class=", "<div>"])
def test_many_broken_tags_take_linear_time(piece):
    started = time.process_time()
    read_blocks(piece * 100_000)
    assert time.process_time() - started < 5


def test_every_word_of_a_long_block_counts():
    start = "word " * 200
    one, other = (block_features(read_blocks(start + end))[0] for end in ("alpha " * 50, "omega " * 50))
    assert (one != other).any()
