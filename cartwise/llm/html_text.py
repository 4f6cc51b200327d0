"""Main text of web pages by a recurrent labeller of their text blocks."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.html_blocks import FEATURES, block_features, read_blocks
from cartwise.llm.words import slices

HIDDEN = 16
_MAIN = "\ue000"  # marks main text in made-up training pages

#: Ways in which pages mark up an article, and everything that is not part of it.
ARTICLES = ['article', 'main', 'article class="post"', 'div class="article-body"', 'div class="entry-content"', 'div class="post-content"', 'div id="content"', 'section class="story"', 'div class="main-text"', 'div']
ASIDES = {
    "menu": ['nav', 'nav class="menu"', 'div class="menu"', 'ul class="navigation"', 'div id="nav"', 'div class="breadcrumb"', 'div class="navbar"'],
    "header": ['header', 'div class="header"', 'div id="header"', 'div class="site-header"', 'div class="masthead"', 'div class="topbar"'],
    "footer": ['footer', 'div class="footer"', 'div id="footer"', 'div class="site-footer"', 'div class="copyright"'],
    "sidebar": ['aside', 'div class="sidebar"', 'aside class="related"', 'div class="related-posts"', 'div id="sidebar"', 'div class="widget"', 'div class="popular"', 'section class="recommended"'],
    "notice": ['div class="cookie-notice"', 'div class="notice"', 'div class="banner"', 'div id="cookie-consent"', 'div class="alert"', 'div class="popup"', 'div role="dialog"', 'div class="newsletter"'],
    "advert": ['div class="ad"', 'div class="ads"', 'div class="advert"', 'div class="sponsored"', 'div id="ad-top"', 'div class="promo"', 'aside class="advertisement"'],
    "form": ['form', 'form class="search"', 'form class="subscribe"', 'form id="login"'],
    "comments": ['div class="comments"', 'section class="comments"', 'div id="comments"', 'ol class="comment-list"', 'div class="comment"', 'div class="discussion"', 'section id="respond"', 'div class="replies"'],
    "share": ['div class="share"', 'div class="social"', 'ul class="share-buttons"', 'div class="tags"'],
}


def _wrap(opening: str, body: str) -> str:
    return f"<{opening}>{body}</{opening.split()[0]}>"


def made_page(texts: list[str], pick: random.Random) -> str:
    """A training page of random layout around given texts, its main text marked."""

    def words(most: int) -> str:
        found = pick.choice(texts).split()
        start = pick.randrange(len(found))
        return " ".join(found[start : start + pick.randint(1, most)]).replace("<", " ")

    def aside(kind: str) -> str:
        if kind in ("menu", "share") or kind in ("header", "footer", "sidebar") and pick.random() < 0.5:
            body = _wrap("ul", "".join(f'<li><a href="/x">{words(4)}</a></li>' for _ in range(pick.randint(1, 8))))
        elif kind == "comments":
            body = "".join(_wrap(pick.choice(["p", "li", "div"]), words(60)) for _ in range(pick.randint(1, 6)))
        else:
            body = "".join(pick.choice(["{}", "<p>{}</p>", "<div>{}</div>", "<h3>{}</h3>", "<label>{}</label>"]).format(words(25)) for _ in range(pick.randint(1, 3)))
        return _wrap(pick.choice(ASIDES[kind]), body)

    def paragraph() -> str:
        text = _MAIN + words(pick.choice([3, 20, 120]))
        return pick.choice(["<p>{}</p>"] * 6 + ["<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<table><tr><td>{}</td></tr></table>", "<pre>{}</pre>", "<figure><figcaption>{}</figcaption></figure>", "<div>{}</div>"]).format(text)

    body = [f"<h1>{_MAIN}{words(12)}</h1>"] * (pick.random() < 0.8) + [paragraph() for _ in range(pick.randint(1, 12))]
    if pick.random() < 0.3:
        body.insert(pick.randint(1, len(body)), aside(pick.choice(["advert", "sidebar", "share", "notice", "form", "comments"])))
    before = [aside(k) for k in ("notice", "header", "menu", "advert", "form", "sidebar") if pick.random() < 0.45]
    after = [aside(k) for k in ("share", "comments", "sidebar", "form", "advert", "notice", "footer") if pick.random() < 0.45]
    pick.shuffle(before)
    page = "".join(before) + _wrap(pick.choice(ARTICLES), "".join(body)) + "".join(after)
    return f"<html><body>{_wrap(pick.choice(['div class=\"page\"', 'div id=\"wrapper\"', 'div']), page) if pick.random() < 0.3 else page}</body></html>"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Blocks as (time, page, feature), which of them are real, and the index that turns every page around."""
    sizes = np.array(list(map(len, pages)))
    x = np.zeros((sizes.max(), len(pages), pages[0].shape[1]), np.float32)
    for i, page in enumerate(pages):
        x[: len(page), i] = page
    time = np.arange(sizes.max())[:, None]
    return x, time < sizes, np.where(time < sizes, sizes - 1 - time, time)


class BlockLabeller:
    """A bidirectional LSTM over a page's blocks with one output each: the log-odds of being main text."""

    def __init__(self, seed: int = 0):
        pick = np.random.default_rng(seed)
        self.weights = {"out": pick.normal(0, 0.2, (2 * HIDDEN, 1)), "out_bias": np.zeros(1)}
        for way in ("down", "up"):
            self.weights[way + "_in"] = pick.normal(0, 0.1, (FEATURES, 4 * HIDDEN))
            self.weights[way + "_state"] = pick.normal(0, 0.2, (HIDDEN, 4 * HIDDEN))
            self.weights[way + "_bias"] = np.repeat([0.0, 1.0, 0.0, 0.0], HIDDEN)  # remember at first
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def _read(self, way: str, x: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each block, and per step what the way back needs."""
        drive = x @ self.weights[way + "_in"] + self.weights[way + "_bias"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, steps = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            gates = drive[t] + h @ self.weights[way + "_state"]
            take, keep, show = np.split(_sigmoid(gates[:, : 3 * HIDDEN]), 3, axis=1)
            new = np.tanh(gates[:, 3 * HIDDEN :])
            steps.append((h, c, take, keep, show, new))
            c = keep * c + take * new
            h = states[t] = show * np.tanh(c)
        return states, steps

    def _both(self, pages: list[np.ndarray]):
        x, real, turned = _pad(pages)
        column = np.arange(x.shape[1])
        back = x[turned, column]
        down, down_steps = self._read("down", x)
        up, up_steps = self._read("up", back)
        joined = np.concatenate([down, up[turned, column]], axis=2)
        return x, back, real, (turned, column), joined, down_steps, up_steps, (joined @ self.weights["out"])[..., 0] + self.weights["out_bias"]

    def predict(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text. Pages of like length are read together."""
        result: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        for start in range(0, len(order), 128):
            chosen = order[start : start + 128]
            odds = self._both([pages[i] for i in chosen])[-1]
            for column, i in enumerate(chosen):
                result[i] = odds[: len(pages[i]), column] > 0
        return result

    def gradients(self, pages: list[np.ndarray], labels: list[np.ndarray]) -> dict[str, np.ndarray]:
        """Of the mean logistic loss over all blocks, by going back through time."""
        x, back, real, turn, joined, down_steps, up_steps, odds = self._both(pages)
        wanted = _pad([y[:, None].astype(np.float32) for y in labels])[0][..., 0]
        error = np.where(real, _sigmoid(odds) - wanted, 0)[..., None].astype(np.float32) / real.sum()
        grads = {"out": (joined * error).sum((0, 1))[:, None], "out_bias": error.sum((0, 1))}
        reach = error * self.weights["out"][:, 0]
        for way, data, steps, reached in (("down", x, down_steps, reach[..., :HIDDEN]), ("up", back, up_steps, reach[..., HIDDEN:][turn])):
            d_gates = np.empty((*data.shape[:2], 4 * HIDDEN), np.float32)
            d_state = np.zeros_like(self.weights[way + "_state"])
            dh = dc = np.zeros((data.shape[1], HIDDEN), np.float32)
            for t in range(len(data) - 1, -1, -1):
                h, c, take, keep, show, new = steps[t]
                inner = np.tanh(keep * c + take * new)
                dh = dh + reached[t]
                dc = dc + dh * show * (1 - inner**2)
                d_gates[t] = np.concatenate([dc * new * take * (1 - take), dc * c * keep * (1 - keep), dh * inner * show * (1 - show), dc * take * (1 - new**2)], 1)
                d_state += h.T @ d_gates[t]
                dh, dc = d_gates[t] @ self.weights[way + "_state"].T, dc * keep
            flat = d_gates.reshape(-1, 4 * HIDDEN)
            grads |= {way + "_state": d_state, way + "_in": data.reshape(-1, FEATURES).T @ flat, way + "_bias": flat.sum(0)}
        return grads


def train_labeller(texts: list[str], pages: int = 3000, rounds: int = 4, seed: int = 0) -> BlockLabeller:
    """Fit a labeller to made-up pages of many layouts, filled with the given texts, by Adam."""
    pick = random.Random(seed)
    texts = [t for t in texts if t.strip()] or ["text of a page"]
    read = [read_blocks(made_page(texts, pick)) for _ in range(pages)]
    labels = [np.array([b.text.startswith(_MAIN) for b in blocks]) for blocks in read]
    inputs = [block_features([b._replace(text=b.text.lstrip(_MAIN) or "-") for b in blocks]) for blocks in read]
    model, mean, spread, step = BlockLabeller(seed), {}, {}, 0
    order = sorted(range(pages), key=lambda i: len(inputs[i]))
    batches = [order[i : i + 32] for i in range(0, pages, 32)]
    for part in range(rounds):
        pick.shuffle(batches)
        for batch in batches:
            step += 1
            for name, g in model.gradients([inputs[i] for i in batch], [labels[i] for i in batch]).items():
                mean[name] = 0.9 * mean.get(name, 0) + 0.1 * g
                spread[name] = 0.99 * spread.get(name, 0) + 0.01 * g**2
                rate = 0.02 * (1 - part / rounds)
                model.weights[name] -= (rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(spread[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return model


def fit_labeller(pages: DataFrame, max_pages: int = 200) -> BlockLabeller:
    """Train on layouts filled with the texts of at most ``max_pages`` pages, those whose ids hash lowest."""
    filled = pages.filter("html is not null").select("page_id", "html")
    picked = filled.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(max_pages).distinct()
    rows = filled.join(F.broadcast(picked), "page_id").orderBy("page_id", F.xxhash64("html")).limit(max_pages).collect()
    return train_labeller([b.text for r in rows for b in read_blocks(r.html)])


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """All columns of ``pages`` and ``text``, the main text of the whole ``html``.

    The labeller judges every block by its tag path and words and by all other
    blocks of the page. The chosen blocks are joined in page order by one space.
    A null or empty page, or one without main text, gives the empty text. A
    column ``text`` is replaced.
    """
    pages = pages.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                read = [read_blocks(page) for page in part.column("html").to_pylist()]
                chosen = model.predict([block_features(blocks) for blocks in read])
                texts = [" ".join(b.text for b, main in zip(blocks, keep, strict=True) if main) for blocks, keep in zip(read, chosen, strict=True)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    return pages.mapInArrow(run, T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())]))
