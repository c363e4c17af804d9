"""Score texts with an interpolated modified Kneser-Ney trigram model.

The model is counted over all training documents and kept as sorted arrays in the
shared folder, cut into parts of bounded size:

* words: hashes in order, with how often each word occurs, how many different
  words precede it, and the pairs it begins by how many different words precede them;
* pairs: how often each occurs, and how many words follow it once, twice or more often;
* triples of words: how often each occurs, in the part of their first two words.

Pairs and triples are known by fingerprints of 32 bits besides their place, so one that
never occurred is taken for another about once in 300 million lookups.  Most pairs occur
once, and need no counts.  A pair is preceded by as many different words as it occurs,
less the repetitions of the triples that end in it, so only repeated triples are passed
on to the part of their last two words.

Tasks sum up their own counts first and pass them on as packed runs; the runs of one
part are merged by one task, which writes the part under a name of its own, so a
repeated attempt writes the same file again.  Scoring tasks map the arrays into
memory, where all workers of a machine share them.  If the shared folder is not a
file system that tasks can open directly, each worker maps a private copy.

A text's tokens are its words between white space, with A-Z in lower case, and one
end.  Word numbers have 32 bits, so a vocabulary may hold four billion words.

Edge cases: a NULL text is empty and has the end as its only token; repeated rows
are scored alike; without training documents all words are equally unknown; an
empty table gives an empty result; columns besides the id, the text and the
training mark are ignored.
"""

from __future__ import annotations

import functools
import tempfile
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm.texts import NOT_SPACE, blocks, mix, read_table, words
from mercato.session import new_run_dir

#: Tokens of the training text for each part of the model.
PART_TOKENS = 4_000_000

#: Counts that a task gathers before it passes them on.
_RUN_ROWS = 1 << 22

_BLOCK_BYTES = 1 << 22
_END, _BEGIN = np.uint64(1), np.uint64(2)
_RUN = "part int, keys binary, counts binary"


def _pack(values: np.ndarray) -> bytes:
    """Compress integers: bytes of equal weight together, so that small values cost little."""
    raw = np.ascontiguousarray(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(values).to_bytes(8, "little") + (pa.Codec("zstd", 1).compress(raw, asbytes=True) if raw else b"")


def _unpack(data: bytes) -> np.ndarray:
    rows = int.from_bytes(data[:8], "little")
    if not rows:
        return np.zeros(0, np.uint64)
    raw = pa.Codec("zstd").decompress(data[8:], 8 * rows, asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, rows).T).view(np.uint64).ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sums of their counts (one row per key)."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first, axis=0)


def _part_of(scrambled: np.ndarray, parts: int) -> np.ndarray:
    """Part of each key by its scrambled value, in order of that value."""
    return ((scrambled >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _counted(pairs: np.ndarray, last: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different triples (a pair and a last word) in order, with the sums of their counts."""
    order = np.lexsort((last, pairs))
    pairs, last = pairs[order], last[order]
    first = np.flatnonzero(np.concatenate([[True], (pairs[1:] != pairs[:-1]) | (last[1:] != last[:-1])]))
    return pairs[first], last[first], np.add.reduceat(counts[order], first)


def _runs(keys: np.ndarray, counts: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    """One row for each part that has keys."""
    order = np.argsort(part, kind="stable")
    found, first = np.unique(part[order], return_index=True)
    cut = [np.split(x[order], first[1:]) if len(found) else [] for x in (keys, counts)]
    packed = [[_pack(np.diff(k, prepend=np.uint64(0))) for k in cut[0]], [_pack(c.T.ravel()) for c in cut[1]]]
    return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), *(pa.array(p, pa.binary()) for p in packed)], ["part", "keys", "counts"])


def _joined(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The runs of one part one after the other; ``width`` counts for each key."""
    keys = [np.cumsum(_unpack(k.as_py()), dtype=np.uint64) for k in table.column("keys")]
    counts = [_unpack(c.as_py()).reshape(width, -1).T for c in table.column("counts")]
    return np.concatenate(keys), np.concatenate(counts)


def _merged(table: pa.Table, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The runs of one part as one, with one row per key."""
    return _summed(*_joined(table, width))


def _write(folder: str, name: str, values: np.ndarray) -> None:
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    attempt = f"{path}/.{name}-{uuid.uuid4().hex}"
    with store.open_output_stream(attempt) as out:
        out.write(np.ascontiguousarray(values).data)
    store.move(attempt, f"{path}/{name}")


@functools.lru_cache(maxsize=None)
def _mapped(folder: str, name: str, kind: str) -> np.ndarray:
    """An array of the model, mapped into memory; empty where a part has none."""
    store, path = pyarrow.fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{name}").type == pyarrow.fs.FileType.NotFound:
        return np.zeros(0, kind)
    if isinstance(store, pyarrow.fs.LocalFileSystem):
        file = open(f"{path}/{name}", "rb")
    else:
        file = tempfile.TemporaryFile()
        with store.open_input_stream(f"{path}/{name}") as stored:
            while piece := stored.read(1 << 24):
                file.write(piece)
        file.flush()
    with file:
        size = file.seek(0, 2)
        return np.memmap(file, dtype=kind, mode="r") if size else np.zeros(0, kind)


def _pair_hashes(pairs: np.ndarray) -> np.ndarray:
    return mix(pairs + np.uint64(0x9E3779B97F4A7C15))


def _triple_hashes(pairs: np.ndarray, last: np.ndarray) -> np.ndarray:
    return mix(_pair_hashes(pairs) + (last + np.uint64(1)) * np.uint64(0xD1B54A32D192ED03))


def _keep_set(folder: str, name: str, hashes: np.ndarray) -> np.ndarray:
    """Store hashes by their first bits, as places, and the 32 bits after those.  Returns
    the order in which they are stored."""
    order = np.argsort(hashes)
    bits = max(1, len(hashes).bit_length() - 4)
    places = np.arange((1 << bits) + 1, dtype=np.uint64)
    _write(folder, f"{name}-limits", np.searchsorted(hashes[order] >> np.uint64(64 - bits), places).astype(np.uint32))
    _write(folder, name, (hashes[order] >> np.uint64(32 - bits)).astype(np.uint32))
    return order


def _find(folder: str, name: str, hashes: np.ndarray) -> np.ndarray:
    """Where a stored set has each hash; -1 where it does not."""
    limits, there = _mapped(folder, f"{name}-limits", "u4"), _mapped(folder, name, "u4")
    if not len(there):
        return np.full(len(hashes), -1)
    bits = len(limits).bit_length() - 1
    place = (hashes >> np.uint64(64 - bits)).astype(np.int64)
    wanted = (hashes >> np.uint64(32 - bits)).astype(np.uint32)
    low, end = limits[place].astype(np.int64), limits[place + 1].astype(np.int64)
    high = end
    while (open_ := low < high).any():
        middle = (low + high) // 2
        less = there[np.minimum(middle, len(there) - 1)] < wanted
        low, high = np.where(open_ & less, middle + 1, low), np.where(open_ & ~less, middle, high)
    return np.where((low < end) & (there[np.minimum(low, len(there) - 1)] == wanted), low, -1)


class Model(NamedTuple):
    """Where a model lies, and its totals."""

    folder: str
    parts: int
    first: np.ndarray  # number of the first word of each part
    tokens: int
    vocabulary: int
    discounts: np.ndarray  # of triples, pairs and words
    pairs: int
    unseen: float  # share of the word distribution that is spread evenly


def _tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each block: first row, rows, token hashes with an end after each text, and
    the number of each text's first token."""
    for block in blocks(column, _BLOCK_BYTES):
        found = words(block, NOT_SPACE)
        yield block.first, block.rows, np.insert(found.hashes, found.first[1:], _END), found.first + np.arange(block.rows + 1)


def _find_words(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Part, place in the part, and whether it exists, for each hash."""
    part = _part_of(hashes, model.parts)
    place, known = np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
    for p in np.unique(part):
        own = np.flatnonzero(part == p)
        there = _mapped(model.folder, f"words-{p}", "u8")
        if len(there):
            at = np.minimum(np.searchsorted(there, hashes[own]), len(there) - 1)
            place[own], known[own] = at, there[at] == hashes[own]
    return part, place, known


def _contexts(model: Model, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
    """Word details for the different tokens and the begin, the number of each token
    among them, and those of the token before it and of the one before that."""
    different, number = np.unique(np.append(hashes, _BEGIN), return_inverse=True)
    part, place, known = _find_words(model, different)
    before = np.concatenate([[0], number[:-2]]) if len(hashes) else number[:0]
    before[first[:-1]] = number[-1]
    earlier = np.concatenate([number[-1:], before[:-1]]) if len(hashes) else before
    earlier[first[:-1]] = number[-1]
    return part, place, known, number[:-1], before, earlier


def train(docs: DataFrame, text: str = "text", part_tokens: int = PART_TOKENS) -> Model:
    """Count a model over the texts of a table and store it in the shared folder."""
    folder = new_run_dir(docs.sparkSession, "language-model")
    if "://" not in folder:
        folder = folder.replace("file:", "file://") if folder.startswith("file:") else f"file://{folder}"
    docs = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = docs.select(F.sum(F.length("text") / 6 + 1)).first()[0] or 0
    parts = int(size // part_tokens) + 1

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros((0, 1), np.uint64)
        for batch in batches:
            for _, rows, hashes, _ in _tokens(batch.column(0)):
                own, n = np.unique(np.concatenate([hashes, np.full(rows, _BEGIN)]), return_counts=True)
                keys, counts = _summed(np.concatenate([keys, own]), np.concatenate([counts, n.astype(np.uint64)[:, None]]))
                if len(keys) > _RUN_ROWS:
                    yield _runs(keys, counts, _part_of(keys, parts))
                    keys, counts = keys[:0], counts[:0]
        yield _runs(keys, counts, _part_of(keys, parts))

    def keep_words(table: pa.Table) -> pa.Table:
        keys, counts = _merged(table)
        part = table.column("part")[0].as_py()
        _write(folder, f"words-{part}", keys)
        _write(folder, f"counts-{part}", counts)
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(keys)], "tokens": pa.array([int(counts.sum())])})

    listed = docs.mapInArrow(count_words, _RUN).groupBy("part").applyInArrow(keep_words, "part int, words bigint, tokens bigint").collect()
    sizes = np.zeros(parts, np.int64)
    for row in listed:
        sizes[row["part"]] = row["words"]
    texts, begin = 0, np.uint64(0)
    model = Model(folder, parts, np.cumsum(sizes) - sizes, 0, 0, np.zeros((3, 3)), 0, 1.0)
    if listed:
        part, place, _ = _find_words(model, np.array([_BEGIN]))
        texts = int(_mapped(folder, f"counts-{part[0]}", "u8")[place[0]])
        begin = np.uint64(model.first[part[0]] + place[0])
    model = model._replace(tokens=sum(r["tokens"] for r in listed) - texts, vocabulary=max(0, int(sizes.sum()) - 1))

    def word_part(names: np.ndarray) -> np.ndarray:
        return np.searchsorted(model.first, names.astype(np.int64), side="right") - 1

    def count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0

        def run() -> pa.RecordBatch:
            pairs, last = (np.concatenate(x) for x in zip(*held))
            pairs, last, n = _counted(pairs, last, np.ones(len(pairs), np.uint64))
            return _runs(pairs, np.stack([last, n], axis=1), _part_of(mix(pairs), parts))

        for batch in batches:
            for _, _, hashes, first in _tokens(batch.column(0)):
                part, place, _, number, before, earlier = _contexts(model, hashes, first)
                names = (model.first[part] + place).astype(np.uint64)
                held.append((names[earlier] << np.uint64(32) | names[before], names[number]))
                # A begin after each end, so that pairs with an end are counted like others.
                ends = first[1:] - 1
                held.append((names[before[ends]] << np.uint64(32) | names[number[ends]], np.full(len(ends), begin)))
                rows += len(number)
                if rows > _RUN_ROWS:
                    yield run()
                    held, rows = [], 0
        if held:
            yield run()

    def spread(a: np.ndarray) -> np.ndarray:
        """For pairs that ``a`` words precede: 1, 2, 3 or more, ``a``, exactly 3, and exactly 4."""
        return np.stack([a == 1, a == 2, a >= 3, a, a == 3, a == 4], axis=1).astype(np.uint64)

    def keep_triples(table: pa.Table) -> pa.Table:
        """Store the triples of a part and the pairs they begin with.  Pass on the repetitions
        of triples, and how words are used in pairs (as part -1 - p) as if no triple were repeated."""
        part = table.column("part")[0].as_py()
        pairs, values = _joined(table, 2)
        pairs, last, counts = _counted(pairs, values[:, 0], values[:, 1])
        first = np.flatnonzero(np.concatenate([[True], pairs[1:] != pairs[:-1]]))
        different, total = pairs[first], np.add.reduceat(counts, first)
        _keep_set(folder, f"single-{part}", _pair_hashes(different[total == 1]))
        more = total > 1
        order = _keep_set(folder, f"pairs-{part}", _pair_hashes(different[more]))
        follow = [np.add.reduceat(x.astype(np.uint32), first)[more] for x in (counts == 1, counts == 2, counts >= 3)]
        _write(folder, f"pair-counts-{part}", np.stack([total[more], *follow], axis=1).astype(np.uint32)[order])

        real = last != begin
        pairs, last, counts = pairs[real], last[real], counts[real]
        order = _keep_set(folder, f"triples-{part}", _triple_hashes(pairs, last))
        stored = counts[order]
        often = np.flatnonzero(stored >= 255)  # these have their counts apart
        _write(folder, f"triple-counts-{part}", np.minimum(stored, 255).astype(np.uint8))
        _write(folder, f"often-{part}", often.astype(np.uint64))
        _write(folder, f"often-counts-{part}", stored[often])

        again = counts > 1
        ends = (pairs[again] & np.uint64(0xFFFFFFFF)) << np.uint64(32) | last[again]
        ends, repeated = _summed(ends, counts[again] - np.uint64(1))
        # Nothing comes before the two begins of a text.
        known = different != (begin << np.uint64(32) | begin)
        left, right = different[known] >> np.uint64(32), different[known] & np.uint64(0xFFFFFFFF)
        right, n = np.unique(right, return_counts=True)
        left, used = _summed(left, spread(total[known]))
        uses = np.zeros((len(left) + len(right) + 1, 11), np.uint64)
        uses[: len(left), 1:7] = used
        uses[len(left) : -1, 0] = n
        uses[-1, 7:] = [(counts == k).sum() for k in (1, 2, 3, 4)]
        names, uses = _summed(np.concatenate([left, right, [begin]]), uses)
        return pa.Table.from_batches([_runs(ends, repeated, _part_of(mix(ends), parts)), _runs(names, uses, -1 - word_part(names))])

    def keep_repeated(table: pa.Table) -> pa.Table:
        """Store how many occurrences of each pair repeat a triple; correct the uses of words."""
        part = table.column("part")[0].as_py()
        if part < 0:
            names, uses = _merged(table, 11)
            return pa.Table.from_batches([_runs(names, uses, np.full(len(names), -1 - part))])
        pairs, repeated = _merged(table)
        repeated = repeated[:, 0]
        place = _find(folder, f"pairs-{part}", _pair_hashes(pairs))
        total = _mapped(folder, f"pair-counts-{part}", "u4").reshape(-1, 4)[:, 0]
        every = np.zeros(len(total), np.uint32)
        every[place] = repeated
        _write(folder, f"repeated-{part}", every)
        total = total[place].astype(np.uint64)
        uses = np.zeros((len(pairs), 11), np.uint64)
        uses[:, 1:7] = spread(total - repeated) - spread(total)  # sums wrap around to the right values
        names, uses = _summed(pairs >> np.uint64(32), uses)
        return pa.Table.from_batches([_runs(names, uses, word_part(names))])

    def keep_uses(table: pa.Table) -> pa.Table:
        names, uses = _merged(table, 11)
        part = table.column("part")[0].as_py()
        at = names.astype(np.int64) - model.first[part]
        every, follow = np.zeros((sizes[part], 4), np.uint32), np.zeros(sizes[part], np.uint64)
        every[at], follow[at] = uses[:, :4], uses[:, 4]
        _write(folder, f"uses-{part}", every)
        _write(folder, f"follow-{part}", follow)
        before = uses[:, 0]
        often = [*uses[:, 7:].sum(axis=0), *uses[:, [1, 2, 5, 6]].sum(axis=0), *((before == k).sum() for k in (1, 2, 3, 4))]
        totals = [*often, (before >= 3).sum(), before.sum()]
        return pa.table({"totals": pa.array([[int(x) for x in totals]], pa.list_(pa.int64()))})

    used = (
        docs.mapInArrow(count_triples, _RUN)
        .groupBy("part")
        .applyInArrow(keep_triples, _RUN)
        .groupBy("part")
        .applyInArrow(keep_repeated, _RUN)
        .groupBy("part")
        .applyInArrow(keep_uses, "totals array<bigint>")
        .collect()  # one row for each part
    )
    if not used:
        return model
    totals = np.sum([r["totals"] for r in used], axis=0)
    discounts = np.stack([_discounts(often) for often in totals[:12].reshape(3, 4)])
    unseen = (discounts[2] * [totals[8], totals[9], totals[12]]).sum() / totals[13]
    return model._replace(discounts=discounts, pairs=int(totals[13]), unseen=float(unseen))


def _discounts(often: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes from counts of one, two, and three or more, given
    how many counts are one to four.  Where small corpora lack some, half a count."""
    n = often.astype(float)
    if not n.all():
        return np.full(3, 0.5)
    y = n[0] / (n[0] + 2 * n[1])
    return np.clip([k - (k + 1) * y * n[k] / n[k - 1] for k in (1, 2, 3)], 0.01, [0.99, 1.99, 2.99])


def _taken(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    """Counts less their discount."""
    return np.where(counts > 0, counts - np.concatenate([[0], discounts])[np.minimum(counts, 3).astype(np.int64)], 0)


def _by_part(part: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each part that occurs, and where."""
    order = np.argsort(part, kind="stable")
    some, cuts = np.unique(part[order], return_index=True)
    return zip(some.tolist(), np.split(order, cuts[1:]))


def _pair_counts(model: Model, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each pair how often it occurs and how many words follow it once, twice or more
    often (four columns), and how many different words precede it."""
    found, before = np.zeros((len(pairs), 4)), np.zeros(len(pairs))
    for p, own in _by_part(_part_of(mix(pairs), model.parts)):
        hashes = _pair_hashes(pairs[own])
        once = own[_find(model.folder, f"single-{p}", hashes) >= 0]
        found[once, :2] = before[once] = 1
        place = _find(model.folder, f"pairs-{p}", hashes)
        own, place = own[place >= 0], place[place >= 0]
        if len(own):
            found[own] = _mapped(model.folder, f"pair-counts-{p}", "u4").reshape(-1, 4)[place]
            repeated = _mapped(model.folder, f"repeated-{p}", "u4")
            before[own] = found[own, 0] - (repeated[place] if len(repeated) else 0)
    return found, before


def _triple_counts(model: Model, pairs: np.ndarray, last: np.ndarray) -> np.ndarray:
    """How often each pair is followed by a last word."""
    found = np.zeros(len(pairs))
    for p, own in _by_part(_part_of(mix(pairs), model.parts)):
        place = _find(model.folder, f"triples-{p}", _triple_hashes(pairs[own], last[own]))
        own, place = own[place >= 0], place[place >= 0]
        if len(own):
            found[own] = _mapped(model.folder, f"triple-counts-{p}", "u1")[place]
            often = found[own] == 255
            at = np.searchsorted(_mapped(model.folder, f"often-{p}", "u8"), place[often].astype(np.uint64))
            found[own[often]] = _mapped(model.folder, f"often-counts-{p}", "u8")[at]
    return found


def _scores(model: Model, hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each token whether it is known, and its log10 probability as a single word
    with one added to each count, and in the model."""
    part, place, known, number, before, earlier = _contexts(model, hashes, first)
    counts, uses, follow = np.zeros(len(part)), np.zeros((len(part), 4)), np.zeros(len(part))
    for p in np.unique(part[known]):
        own = np.flatnonzero(known & (part == p))
        counts[own] = _mapped(model.folder, f"counts-{p}", "u8")[place[own]]
        uses[own] = _mapped(model.folder, f"uses-{p}", "u4").reshape(-1, 4)[place[own]]
        follow[own] = _mapped(model.folder, f"follow-{p}", "u8")[place[own]]
    base = np.log10((counts + 1) / (model.tokens + model.vocabulary + 1))
    of_triples, of_pairs, of_words = model.discounts
    single = _taken(uses[:, 0], of_words) / max(model.pairs, 1) + model.unseen / (model.vocabulary + 1)
    left = np.where(follow > 0, (uses[:, 1:] * of_pairs).sum(axis=1) / np.maximum(follow, 1), 1.0)

    names = (model.first[part] + place).astype(np.uint64)
    context, end = (names[a] << np.uint64(32) | names[b] for a, b in ((earlier, before), (before, number)))
    pairs, at = np.unique(np.concatenate([context, end]), return_inverse=True)
    found, preceded = _pair_counts(model, pairs)
    both = np.where(known[before] & known[number], preceded[at[len(end) :]], 0)
    score = _taken(both, of_pairs) / np.maximum(follow[before], 1) + left[before] * single[number]

    found = found[at[: len(end)]] * (known[earlier] & known[before])[:, None]
    seen = np.flatnonzero((found[:, 0] > 0) & (both > 0))
    three = np.zeros(len(end))
    three[seen] = _triple_counts(model, context[seen], names[number[seen]])
    rest = np.where(found[:, 0] > 0, (found[:, 1:] * of_triples).sum(axis=1) / np.maximum(found[:, 0], 1), 1.0)
    score = _taken(three, of_triples) / np.maximum(found[:, 0], 1) + rest * score
    return known[number], base[number], np.log10(score)


def score_texts(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text's log10 probability: (doc id, n_tokens, n_known, train_tokens,
    base_score, score).  ``n_known`` counts tokens that the training text has;
    ``base_score`` rates single words.  Perplexity is 10 ** (-score / n_tokens)."""

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for _, _, hashes, first in _tokens(batch.column(1)):
                known, base, score = _scores(model, hashes, first)
                columns[0].append(np.diff(first))
                for column, values in zip(columns[1:], (known.astype(np.int64), base, score)):
                    column.append(np.add.reduceat(values, first[:-1]))
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
            arrays = [pa.array(np.concatenate(c) if c else [], kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], ["id", "n_tokens", "n_known", "base_score", "score"])

    id_type = docs.schema[doc_id].dataType.simpleString()
    rated = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInArrow(
        rate, f"id {id_type}, n_tokens bigint, n_known bigint, base_score double, score double"
    )
    return rated.select(F.col("id").alias(doc_id), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the seventh of the documents that a checksum of the id holds out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 7 == 2, F.lit(False))


def language_model_query(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder under a model of those not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scores = score_texts(docs, train(docs.where(~held_out())))
    return scores.select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
