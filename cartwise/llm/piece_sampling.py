"""Reproducible sampled segmentations with a SentencePiece vocabulary, and their exact decoding."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwise.llm.words import mix, range_hashes, slices, text_bytes

_loaded: dict = {}

#: Bytes of text sampled at once, which bounds a task's memory. A longer text is handled alone.
PART_BYTES = 1 << 19
#: Bytes of new strings whose paths are laid out at once. A longer string is handled alone.
BLOCK_BYTES = 1 << 16
#: Edges that a task remembers before it starts afresh.
KEPT_EDGES = 1_500_000


@dataclass
class Vocabulary:
    """Pieces as a byte trie: ``step[node, byte]`` is the next node, ``piece[node]`` the id that ends there or -1.

    Nodes that lead on come first; the others need no row in ``step``.
    """

    step: np.ndarray
    piece: np.ndarray
    log_weight: np.ndarray
    byte_ids: np.ndarray
    raw: pa.Array


def load_vocabulary(path: str) -> Vocabulary:
    """Read a ``.model`` file with byte pieces. Weights follow Zipf's law over the pieces' rank by score."""
    if path not in _loaded:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        n = model.get_piece_size()
        raw, byte_ids, normal = [b""] * n, np.full(256, -1), []
        for i in range(n):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                raw[i] = bytes([int(name[3:5], 16)])
                byte_ids[raw[i][0]] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                raw[i] = name.replace("\u2581", " ").encode()
                if b" " not in raw[i][1:]:
                    normal.append(i)
        log_weight = np.full(n, -np.log(n + 2.0))
        ranked = sorted(normal, key=lambda i: -model.get_score(i))
        log_weight[ranked] = -np.log(np.arange(len(ranked)) + 2.0)
        inner = dict.fromkeys([b"", *(raw[i][:k] for i in normal for k in range(1, len(raw[i])))])
        nodes = {text: k for k, text in enumerate(inner | dict.fromkeys(raw[i] for i in normal))}
        step = np.zeros((len(inner), 256), np.int32)
        for text, node in nodes.items():
            if text:
                step[nodes[text[:-1]], text[-1]] = node
        piece = np.full(len(nodes), -1)
        piece[[nodes[raw[i]] for i in normal]] = normal
        _loaded[path] = Vocabulary(step, piece, log_weight, byte_ids, pa.array(raw, pa.large_binary()))
    return _loaded[path]


def build_lattice(vocabulary: Vocabulary, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All piece paths of the strings data[start:end], which lie in a row without gaps, by forward filtering.

    Node i + k lies behind byte i of string k. Returns the number of edges into
    each node and, node by node, every edge's source, its piece and the running
    probability that it is the last one of a path. Every edge starts where a
    character or a byte piece ends, so each of them is on some path.
    """
    n = len(data)
    word = np.repeat(np.arange(len(starts)), ends - starts)
    stop = ends[word]
    found = []
    at, node, length = np.arange(n), np.zeros(n, np.int64), 0
    char = np.select([data < 128, data < 192, data < 224, data < 240], [1, 0, 2, 3], 4)
    spelled = char == 0
    while len(at):
        node = vocabulary.step[node, data[at + length]]
        length += 1
        at, node = at[node > 0], node[node > 0]
        ids = vocabulary.piece[node]
        hit = ids >= 0
        found.append((at[hit], np.full(hit.sum(), length), ids[hit]))
        spelled[at[hit][char[at[hit]] == length]] = True
        more = (at + length < stop[at]) & (node < len(vocabulary.step))
        at, node = at[more], node[more]
    lone = ~spelled  # characters without a piece are spelled in bytes
    for k in range(4):
        first = np.flatnonzero(lone & (char > k)) + k
        first = first[first < n]
        found.append((first, np.ones(len(first), np.int64), vocabulary.byte_ids[data[first]]))
    source, length, token = (np.concatenate(x) for x in zip(*found, strict=True))
    source, target = source + word[source], source + word[source] + length
    order = np.argsort(target * (length.max(initial=0) + 1) + length)  # no two edges are alike in both
    source, target, token = source[order], target[order], token[order]
    n_nodes = n + len(starts)
    degree = np.bincount(target, minlength=n_nodes)
    edge = np.cumsum(degree) - degree
    weight = vocabulary.log_weight[token]
    alpha = np.zeros(n_nodes)
    first = starts + np.arange(len(starts))
    odds = np.zeros(len(source))
    size = ends - starts
    first, size = first[np.argsort(-size)], np.sort(size)
    for depth in range(1, size.max(initial=0) + 1):  # all nodes equally far from their string's start
        nodes = first[: len(size) - np.searchsorted(size, depth)] + depth
        nodes = nodes[degree[nodes] > 0]
        if not len(nodes):
            continue
        each = degree[nodes]
        groups = np.cumsum(each) - each
        into = np.arange(groups[-1] + each[-1]) + np.repeat(edge[nodes] - groups, each)
        value = alpha[source[into]] + weight[into]
        peak = np.maximum.reduceat(value, groups)
        value = np.exp(value - np.repeat(peak, each))
        total = np.add.reduceat(value, groups)
        alpha[nodes] = peak + np.log(total)
        odds[into] = value / np.repeat(total, each)
    running = np.cumsum(odds)
    last = np.cumsum(degree)[degree > 0] - 1
    reach = running - np.repeat(np.append(0, running[last[:-1]]), degree[degree > 0])
    reach[last] = 2  # beyond every random number
    return degree, source, token, reach


class Lattices:
    """The piece paths of every string met so far, so that a task lays out each string once."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.clear()

    def clear(self) -> None:
        self.hashes, self.first, self.last = np.zeros(0, np.uint64), np.zeros(0, np.int32), np.zeros(0, np.int32)
        self.edge, self.source, self.token, self.reach = np.zeros(1, np.int32), np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0)

    def nodes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last node of each string data[start:end]. Strings are told apart by 64-bit hashes."""
        if len(self.source) > KEPT_EDGES:
            self.clear()
        hashes, example, kind = np.unique(range_hashes(data + np.uint64(1), starts, ends), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        if new.any():
            self._add(data, hashes[new], starts[example[new]], ends[example[new]])
        at = np.searchsorted(self.hashes, hashes)
        return self.first[at][kind], self.last[at][kind]

    def _add(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        size = ends - starts
        blocks = np.flatnonzero(np.diff(np.cumsum(size) // BLOCK_BYTES, prepend=-1))
        first, last, degrees, edges, n_nodes = [self.first], [self.last], [], [(self.source, self.token, self.reach)], len(self.edge) - 1
        for a, b in zip(blocks, np.append(blocks[1:], len(size)), strict=True):
            to = np.cumsum(size[a:b])
            begin = to - size[a:b]
            text = data[np.arange(to[-1]) + np.repeat(starts[a:b] - begin, size[a:b])]
            degree, source, token, reach = build_lattice(self.vocabulary, text, begin, to)
            number = n_nodes + np.arange(len(to))
            first.append((begin + number).astype(np.int32))
            last.append((to + number).astype(np.int32))
            degrees.append(degree)
            edges.append(((source + n_nodes).astype(np.int32), token.astype(np.int32), reach))
            n_nodes += len(degree)
        self.source, self.token, self.reach = (np.concatenate(x) for x in zip(*edges, strict=True))
        self.edge = np.append(self.edge, self.edge[-1] + np.cumsum(np.concatenate(degrees))).astype(np.int32)
        hashes = np.append(self.hashes, hashes)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.first, self.last = hashes[order], np.concatenate(first)[order], np.concatenate(last)[order]


def sample(lattices: Lattices, texts: pa.Array, keys: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids of one sampled segmentation of each text, in a row, and the offset of each text's first."""
    data, offsets = text_bytes(pc.binary_join_element_wise(" ", pc.fill_null(texts.cast(pa.string()), ""), ""))
    starts = np.flatnonzero((data == 32) | (data == 10))
    ends = np.append(starts[1:], len(data))
    text_first = np.searchsorted(starts, offsets)
    n_strings = np.diff(text_first)
    base = np.repeat(mix(keys.view(np.uint64) + np.uint64(seed)) - text_first[:-1].astype(np.uint64), n_strings)
    base = mix(base + np.arange(len(starts)).astype(np.uint64))
    first, node = lattices.nodes(data, starts, ends)
    at, drawn, count = np.arange(len(starts)), [], np.zeros(len(starts), np.int64)
    while len(at):  # backward sampling: the last piece of each string, the one before it, and so on
        u = (mix(base + np.uint64(len(drawn))) >> np.uint64(12)) * 2.0**-52
        edge = lattices.edge[node]
        later = np.flatnonzero(u >= lattices.reach[edge])
        while len(later):
            edge[later] += 1
            later = later[u[later] >= lattices.reach[edge[later]]]
        drawn.append((at, lattices.token[edge]))
        count[at] += 1
        node = lattices.source[edge]
        more = node != first
        at, node, first, base = at[more], node[more], first[more], base[more]
    last = np.cumsum(count) - 1
    ids = np.empty(int(count.sum()), np.int32)
    for back, (at, token) in enumerate(drawn):
        ids[last[at] - back] = token
    return ids, np.append(0, np.cumsum(count))[text_first]


def decode(vocabulary: Vocabulary, ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    """The text that each range of ids between two offsets spells, without the space in front."""
    spelled = vocabulary.raw.take(ids)
    ends = np.frombuffer(spelled.buffers()[1], np.int64)[spelled.offset :][offsets] if len(ids) else np.zeros(len(offsets), np.int64)
    rows = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends), spelled.buffers()[2] or pa.py_buffer(b"")])
    return pc.utf8_slice_codeunits(rows.cast(pa.large_string()), 1)


def sample_pieces(docs: DataFrame, model: str, seed: int = 0, verify: bool = False) -> DataFrame:
    """All columns of ``docs`` and ``pieces``, the ids of one sampled segmentation of ``text``.

    Each text, after the space that the vocabulary expects in front, is cut
    before spaces and line ends, which pieces never cross. A segmentation of
    such a part is drawn with probability proportional to the product of its
    pieces' weights: forward filtering sums the weights of all paths to each
    position, backward sampling draws pieces from the end. Characters without
    a piece are spelled in byte pieces. The random numbers derive from
    ``seed`` and ``doc_id`` alone, so any run and partitioning gives the same
    ids, and rows that are equal get equal ids. A null text counts as empty,
    which is a single space piece. With ``verify``, column ``lossless`` says
    whether the ids decode to the text. Columns of these names are replaced.
    """
    docs = docs.drop("pieces", *["lossless"] * verify)
    names = docs.columns
    added = [T.StructField("pieces", T.ArrayType(T.IntegerType())), *[T.StructField("lossless", T.BooleanType())] * verify]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattices = Lattices(load_vocabulary(model))
        release = pa.system_memory_pool().release_unused  # else the process keeps what its largest arrays took, even between tasks
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                texts = part.column("text")
                ids, offsets = sample(lattices, texts, part.column(len(names)).to_numpy(), seed)
                new = [pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))]
                if verify:
                    new.append(pc.equal(decode(lattices.vocabulary, pa.array(ids), offsets), pc.fill_null(texts.cast(pa.large_string()), "")))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *new], [*names, *(field.name for field in added)])
            release()
        lattices.clear()
        release()

    keyed = docs.withColumn("key of " + " ".join(names), F.xxhash64("doc_id"))
    return keyed.mapInArrow(run, T.StructType([*docs.schema.fields, *added]))


def decode_pieces(rows: DataFrame, model: str) -> DataFrame:
    """All columns of ``rows`` and ``decoded``, the exact text that the ids in ``pieces`` spell; null for null."""
    rows = rows.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = load_vocabulary(model)
        for batch in batches:
            pieces = batch.column("pieces")
            offsets = np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(pieces), 0).to_numpy(zero_copy_only=False), dtype=np.int64))
            texts = pc.if_else(pieces.is_valid(), decode(vocabulary, pieces.flatten(), offsets), None).cast(pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])

    return rows.mapInArrow(run, T.StructType([*rows.schema.fields, T.StructField("decoded", T.StringType())]))
