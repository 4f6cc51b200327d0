"""Spelling variants: words one edit apart, found by walking sorted lists with rows of the edit matrix."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.llm.tokenizers import gather
from cartwise.session import stage_table

WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Words of a list from which on it is split further, words that a task walks at once, and words that it looks up at once.
LONG_LIST, CHUNK, BLOCK = 50_000, 50_000, 10_000
#: A cell of the edit matrix that is out of reach.
FAR = 9


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text``; only A to Z are lower-cased. A null text has none."""
    words = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(WORD), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word"))


def _halve(words: DataFrame) -> DataFrame:
    """Put each word in two lists, one for each half of its middle, and leave that half out of the middle.

    One edit leaves the first or the last half of the shorter middle as it is,
    so two words one edit apart meet in at least one list.
    """
    half = F.expr("(least - ahead - behind) div 2")
    sides = F.array(F.struct((F.col("ahead") + half).alias("a"), F.col("behind").alias("b")), F.struct(F.col("ahead").alias("a"), (F.col("behind") + half).alias("b")))
    cut = words.select("word", "n", "least", F.explode(sides).alias("s")).select("word", "n", "least", F.col("s.a").alias("ahead"), F.col("s.b").alias("behind"))
    parts = "concat_ws(' ', least, ahead, left(word, ahead), right(word, behind)) AS list"
    return cut.selectExpr("*", parts, "substring(word, ahead + 1, length(word) - ahead - behind) AS middle")


def _lists(words: DataFrame) -> DataFrame:
    """Lists of words that share an unchanged part, so that all pairs one edit apart meet.

    A list has words of ``least`` letters and one more. Long lists are halved
    again, down to middles of two letters, of which there are few.
    """
    spans = F.explode(F.array(F.length("word"), F.length("word") - 1))
    lists = _halve(words.select("word", "n", spans.alias("least"), F.lit(0).alias("ahead"), F.lit(0).alias("behind")))
    done = []
    while True:
        lists = stage_table(lists)
        long_ = lists.filter("least - ahead - behind > 2").groupBy("list").count().filter(F.col("count") > LONG_LIST)
        long_ = stage_table(long_.select("list"))
        if long_.isEmpty():
            break
        done.append(lists.join(long_, "list", "left_anti").select(lists.columns))
        lists = _halve(lists.join(long_, "list", "left_semi"))
    for part in done:
        lists = lists.unionByName(part)
    return lists


def near_pairs(new_list: np.ndarray, letters: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows (a, b) of all pairs of one list whose texts are exactly one edit apart, in both directions.

    Rows are sorted by list and text, ``letters`` holds the code points of all
    texts in a row, and ``new_list`` marks the first row of a list. Texts that
    share a prefix are neighbours: a row of the edit matrix is worked out once
    for such a range, from the row of the range around it, and only its three
    cells next to the diagonal. A range is left as soon as its prefix needs more
    than one edit. All texts walk the list together, one letter a step.
    """
    starts = np.cumsum(lengths) - lengths
    padded = np.append(letters, np.zeros(3, letters.dtype))
    n = len(lengths)

    # Letters that each text shares with the one before it; -1 at the start of a list.
    shared, open_, depth = np.where(new_list, -1, 0), np.flatnonzero(~new_list), 0
    while len(open_):
        open_ = open_[(lengths[open_] > depth) & (lengths[open_ - 1] > depth)]
        open_ = open_[padded[starts[open_] + depth] == padded[starts[open_ - 1] + depth]]
        depth += 1
        shared[open_] = depth

    found = []
    for block in range(0, n, BLOCK):
        query = np.arange(block, min(n, block + BLOCK))
        heads = np.flatnonzero(new_list)
        inside = np.searchsorted(heads, query, side="right") - 1
        first, last = heads[inside], np.append(heads, n)[inside + 1]
        before, on, after = np.full(len(query), FAR), np.zeros(len(query), int), np.ones(len(query), int)
        depth = 0
        while len(query):
            # Each range falls into ranges that share one letter more.
            heads = np.flatnonzero((shared <= depth) & (lengths > depth))
            ends = np.append(np.flatnonzero(shared <= depth), n)
            a, b = np.searchsorted(heads, first), np.searchsorted(heads, last)
            again = np.repeat(np.arange(len(query)), b - a)
            first = gather(heads, a, b - a)
            last = ends[np.searchsorted(ends, first, side="right")]
            query, before, on, after = query[again], before[again], on[again], after[again]
            letter, at, left = padded[starts[first] + depth], starts[query] + depth, lengths[query] - depth
            differs = [(padded[np.clip(at + k, 0, len(padded) - 1)] != letter) | (left <= k) for k in (-1, 0, 1)]
            new_before = np.minimum(before + differs[0], on + 1)
            new_on = np.where(left >= 1, np.minimum(np.minimum(on + differs[1], after + 1), new_before + 1), FAR)
            new_after = np.where(left >= 2, np.minimum(after + differs[2], new_on + 1), FAR)
            new_before = np.where(left >= 0, new_before, FAR)
            depth += 1
            cell = np.where(left == 0, new_before, np.where(left == 1, new_on, np.where(left == 2, new_after, FAR)))
            hit = (lengths[first] == depth) & (cell == 1)
            found.append((query[hit], first[hit]))
            alive = np.minimum(np.minimum(new_before, new_on), new_after) <= 1
            query, first, last = query[alive], first[alive], last[alive]
            before, on, after = new_before[alive], new_on[alive], new_after[alive]
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int), np.zeros(0, int))


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs one edit apart from rows sorted by list and middle; whole lists are walked together."""

    def pairs(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        lists, middles = (rows.column(c).combine_chunks() for c in ("list", "middle"))
        new_list = np.append(True, pc.not_equal(lists[1:], lists[:-1]).to_numpy(zero_copy_only=False))
        letters = np.frombuffer("".join(middles.to_pylist()).encode("utf-32-le"), np.uint32)
        a, b = near_pairs(new_list, letters, pc.utf8_length(middles).to_numpy().astype(np.int64))
        size = pc.utf8_length(rows.column("word")).to_numpy()
        least = rows.column("least").to_numpy()
        here = np.minimum(size[a], size[b]) == least[a]  # others meet in the lists for longer words
        a, b = pa.array(a[here]), pa.array(b[here])
        near = rows.take(b)
        return pa.Table.from_arrays([rows.column("word").take(a), near.column("word"), near.column("n")], ["word", "near", "near_n"])

    waiting, size = [], 0
    for batch in batches:
        waiting.append(batch)
        size += batch.num_rows
        if size >= CHUNK:
            rows = pa.Table.from_batches(waiting)
            lists = rows.column("list")
            last = pc.index(lists, lists[-1]).as_py()  # the last list may go on
            if last:
                yield from pairs(rows[:last]).to_batches()
            waiting, size = rows[last:].to_batches(), 0 if last else size
    if waiting:
        yield from pairs(pa.Table.from_batches(waiting)).to_batches()


def _follow(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from ``word``, for each row of ``forms`` (``word``, ``form``).

    Every round doubles the steps taken. Counts at least double along a chain,
    so it is short and has no cycle.
    """
    roots = stage_table(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stage_table(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if joined.filter("moved").isEmpty():
            return roots
        roots = joined.drop("moved")


def spelling_variants(words: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """Group the spellings in ``words``, which has a ``word`` for each occurrence, around their most frequent forms.

    One row per different word of at least ``least_letters`` letters that occurs
    ``least_count`` times: ``n``, its occurrences; ``n_near``, how many other such
    words are one inserted, deleted or replaced letter away; ``form``, the most
    frequent of these (the first in code-point order among equals) if it occurs
    at least twice as often, and ``form_n``; ``root``, where following the forms
    ends, or the word itself. Null words are left out; no words give no rows.
    """
    counts = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counts = stage_table(counts.filter(F.col("n") >= least_count))
    lists = _lists(counts).select("list", "middle", "word", "n", "least").repartition("list").sortWithinPartitions("list", "middle")
    pairs = lists.mapInArrow(_walk, "word string, near string, near_n long").distinct()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    nearest = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    joined = counts.join(nearest, "word", "left")
    clear = -F.col("best.order") >= 2 * F.col("n")
    found = stage_table(
        joined.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(clear, F.col("best.form")).alias("form"), F.when(clear, -F.col("best.order")).alias("form_n"))
    )
    roots = _follow(found.filter("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
