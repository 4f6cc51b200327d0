"""Packing documents into few token sequences of equal capacity by linear grouping and best fit.

Lengths are whole numbers up to the capacity, so the counts per length say all
there is to plan, however many documents there are. The plan is made from these
counts; Spark numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.llm.tokenizers import tokens_of
from cartwise.llm.words import slices

PIECES = "part int, rank long, doc_id long, piece int, start long, length int, ids binary"
PLACES = "length int, first long, until long, sequence long, each long, place long"

#: Lengths over this part of the capacity are large: at most three fit in a sequence.
LARGE = 1 / 4
#: Groups of equal size whose lengths are rounded up to the longest one. More take longer to plan and waste less.
GROUPS = 512


@dataclass
class Run:
    """``count`` sequences of equal content: ``(length, number)`` in the order in which they lie there."""

    count: int
    content: list[tuple[int, int]]


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """How many of each size to put in one sequence for the greatest sum of ``prices``."""
    before = np.arange(capacity + 1) - sizes[:, None]
    before[before < 0] = capacity + 1  # no room
    value, choices = np.zeros(capacity + 2), []
    value[-1] = -np.inf
    for _ in range(capacity // int(sizes.min())):
        options = value[before] + prices[:, None]
        choice = options.argmax(axis=0)
        better = options[choice, np.arange(capacity + 1)]
        choices.append(np.where(better > value[:-1], choice, -1))
        value = np.append(np.maximum(better, value[:-1]), -np.inf)
    found, room = np.zeros(len(sizes), int), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            found[choice[room]] += 1
            room -= sizes[choice[room]]
    return found


def configurations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Iterator[tuple[np.ndarray, int]]:
    """Mixes of ``sizes`` that fill a sequence best, and how often to use each; few documents of a size stay over.

    Each mix is the fullest one, where longer documents count for a little more
    than their length so that none of them is left without partners. It is used
    until one of its sizes runs short.
    """
    left, prices = demand.copy(), (sizes / capacity) ** 1.1
    while (left > 0).any():
        open_ = np.flatnonzero(left)
        mix = np.zeros(len(sizes), int)
        mix[open_] = _best_configuration(sizes[open_], prices[open_], capacity)
        uses = int((left[mix > 0] // mix[mix > 0]).min())
        left -= mix * uses
        if uses:
            yield mix, uses
        else:
            left[(mix > 0) & (left < mix)] = 0


def _take(lengths: list[list[int]], number: int) -> list[tuple[int, int]]:
    """Remove the first ``number`` documents of a list of [length, count]."""
    taken = []
    while number:
        length, count = lengths[0]
        some = min(count, number)
        taken.append((length, some))
        number -= some
        lengths[0][1] -= some
        if not lengths[0][1]:
            lengths.pop(0)
    return taken


def _side_by_side(slots: list[list[tuple[int, int]]]) -> Iterator[Run]:
    """Sequences that take one document from each slot, equal neighbours joined."""
    ends = sorted({int(e) for slot in slots for e in np.cumsum([n for _, n in slot])})
    at = 0
    for end in ends:
        content = []
        for slot in slots:
            place = np.searchsorted(np.cumsum([n for _, n in slot]), at, side="right")
            content.append((slot[place][0], 1))
        yield Run(end - at, content)
        at = end


def pack_large(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[Run]:
    """Linear grouping: sequences for most documents of ``counts`` (length to number); those used are taken off.

    The documents, longest first, form groups of equal size, whose lengths are
    rounded up to the longest one. The best mixes of these few sizes are used a
    whole number of times, and each place in them goes to a document of the
    group with its true length.
    """
    waiting = [[length, counts[length]] for length in sorted(counts, reverse=True)]
    total = sum(counts.values())
    size = -(-total // groups)
    members: dict[int, list[list[int]]] = {}
    while waiting:
        group = _take(waiting, min(size, sum(n for _, n in waiting)))
        members.setdefault(group[0][0], []).extend([length, n] for length, n in group)
    if not members:
        return []
    sizes, runs = np.array(list(members)), []
    demand = np.array([sum(n for _, n in m) for m in members.values()])
    for mix, uses in configurations(sizes, demand, capacity):
        slots = [members[int(size)] for size, n in zip(sizes, mix, strict=True) for _ in range(n)]
        runs += _side_by_side([_take(slot, uses) for slot in slots])
    for run in runs:
        for length, _ in run.content:
            counts[length] -= run.count
    return runs


def pack_best_fit(runs: list[Run], counts: dict[int, int], capacity: int) -> list[Run]:
    """Put each document of ``counts``, longest first, where it leaves the least room; open new sequences if none has any."""
    rooms: dict[int, list[Run]] = {}
    for run in runs:
        rooms.setdefault(capacity - sum(length * n for length, n in run.content), []).append(run)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            room = min((r for r in rooms if r >= length), default=capacity)
            found = rooms.get(room) or [Run(left, [])]
            run = found.pop()
            if not found:
                rooms.pop(room, None)
            each = min(room // length, left)
            used = min(run.count, left // each)
            if used < run.count and run.content:
                rooms.setdefault(room, []).append(Run(run.count - used, run.content))
            rooms.setdefault(room - each * length, []).append(Run(used, [*run.content, (length, each)]))
            left -= used * each
    return [run for room in sorted(rooms) for run in rooms[room]]


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Run]:
    """Sequences of at most ``capacity`` tokens for ``counts[length]`` documents of each length."""
    large = {length: n for length, n in counts.items() if capacity * LARGE < length < capacity}
    runs = pack_large(large, capacity)
    rest = {length: large.get(length, n) for length, n in counts.items()}
    return pack_best_fit(runs, {length: n for length, n in rest.items() if n}, capacity)


def places(runs: list[Run]) -> list[tuple[int, int, int, int, int, int]]:
    """The plan as :data:`PLACES`: documents ``first`` to ``until`` of a length, ``each`` a sequence, from ``sequence`` on."""
    rows, seen, sequence = [], {}, 0
    for run in runs:
        place = 0
        for length, each in run.content:
            first = seen.get(length, 0)
            seen[length] = first + run.count * each
            rows.append((length, first, seen[length], sequence, each, place))
            place += length * each
        sequence += run.count
    return rows


def _number(lengths: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """Number the pieces of each length from ``seen[length]`` on, and count them there."""
    order = np.argsort(lengths, kind="stable")
    ranks = np.empty(len(lengths), np.int64)
    ranks[order] = np.arange(len(lengths)) - np.searchsorted(lengths[order], lengths[order])
    ranks += seen[lengths]
    seen += np.bincount(lengths, minlength=len(seen))
    return ranks


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024) -> DataFrame:
    """Token ids of every text of ``docs`` (``doc_id``, ``text``) in pieces of at most ``capacity``.

    ``end_id`` ends each document; a null text counts as empty. Documents that
    are too long are cut so that all pieces but the first are full. ``start``
    counts the ids before a piece, ``ids`` holds little-endian 32-bit integers,
    and ``rank`` numbers the pieces of one length in a ``part``, a task's share.
    Store the result before use: another run may deal the parts anew.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part = tokens_of(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for some in slices(batch, "text"):
                ids, offsets = tokens.ids(some.column("text"), end_id)
                sizes = np.diff(offsets)
                pieces = -(-sizes // capacity)
                doc = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                length = np.where(piece == 0, first[doc], capacity)
                start = np.where(piece == 0, 0, first[doc] + (piece - 1) * capacity)
                ends = np.append(0, np.cumsum(length) * 4).astype(np.int32)
                data = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(ends), pa.py_buffer(ids.astype("<i4"))])
                columns = [np.full(len(doc), part, np.int32), _number(length, seen), some.column("doc_id").take(pa.array(doc)), piece.astype(np.int32), start, length.astype(np.int32), data]
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], PIECES.replace(",", "").split()[::2])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def place_pieces(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to stored ``pieces`` of :func:`cut_documents`; ``part`` and ``rank`` go.

    Columns between may be replaced first: a join moves the rows, so leave out
    ``ids`` where a digest will do. The plan is broadcast. Its size depends on
    the capacity: a few thousand rows for 1,024, since equal sequences share
    theirs. Each sequence is filled from 0 on without gaps. No pieces give no rows.
    """
    counts = pieces.groupBy("part", "length").agg(F.count("*").alias("pieces"))
    totals = {r.length: r.pieces for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    plan = pieces.sparkSession.createDataFrame(places(plan_sequences(totals, capacity)), PLACES)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("part", "length", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["part", "length"]).withColumn("number", F.col("base") + F.col("rank"))
    plan = plan.withColumnRenamed("length", "planned")
    found = numbered.join(F.broadcast(plan), F.expr("length = planned and number >= first and number < until"))
    within = F.col("number") - F.col("first")
    kept = [c for c in pieces.columns if c not in ("part", "rank")]
    return found.select(
        *kept,
        (F.col("sequence") + F.expr("(number - first) div each")).alias("sequence_id"),
        (F.col("place") + within % F.col("each") * F.col("length")).alias("offset"),
    )


def join_sequences(placed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id`` and ``ids``, all pieces in the order of their offsets."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(F.col("parts"), F.lit(b""), lambda ids, p: F.concat(ids, p["ids"]))
    return placed.groupBy("sequence_id").agg(parts.alias("parts")).select("sequence_id", joined.alias("ids"))
