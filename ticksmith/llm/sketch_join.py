"""Exact similarity join of texts by the Jaccard index of their word shingles, over parity sketches.

Every shingle toggles one bit of a document's sketch.  Bits in which two sketches
differ come from shingles that only one of the documents has, so their number never
exceeds the size of the symmetric difference.  Documents of sizes a and b with a
Jaccard index of at least 0.8 differ in at most (a + b) / 9 shingles, which is at
most a quarter of either size.

* Candidates: a wide sketch is cut into more blocks than there can be differences, so
  that similar documents agree in some block (pigeonhole).  Blocks are ranked by how
  many bits they have, and a document gives only as many as needed, the fullest first:
  those are the rarest.  The number of blocks depends on the size band; a document
  near a border also joins the band below.
* A short sketch then rules out most candidates by its Hamming distance.
* What is left falls into groups within which the shingle sets are compared exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.components import components
from ticksmith.llm.joins import broadcast_if_small
from ticksmith.llm.text import mix, windows, word_hashes
from ticksmith.llm.workers import prepare
from ticksmith.session import materialize

WIDTH = 5
SINGLE_BAND = 6
BLOCK_BITS = np.uint64(1 << 32)
SKETCH_BITS = (64, 4096)
CHUNK = 4096


def _firsts(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:])
    return np.flatnonzero(new)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct five-word shingles of each text as sorted hashes; a shorter text is one shingle."""
    words, first = word_hashes(texts)
    counts = np.diff(first)
    hashes, starts = windows(words, first, WIDTH)
    whole = np.zeros(len(counts), np.uint64)
    for n in range(1, WIDTH):
        short = np.flatnonzero(counts == n)
        own = words[(first[short, None] + np.arange(n)).ravel()]
        whole[short] = windows(own, np.arange(len(short) + 1) * n, n)[0]
    for i, n in enumerate(counts):
        own = np.sort(hashes[starts[i]:starts[i + 1]]) if n >= WIDTH else whole[i:i + min(n, 1)]
        yield own[_firsts(own)]


def _name(shingles: np.ndarray) -> int:
    """A number that stands for a set of shingles."""
    return int((mix(shingles + np.uint64(77)).sum() ^ shingles.sum()).astype(np.int64))


def _parity(places: np.ndarray) -> np.ndarray:
    """Bits that are set after toggling each of ``places``."""
    places = np.sort(places)
    starts = _firsts(places)
    return places[starts[np.diff(np.append(starts, len(places))) % 2 == 1]]


def block_keys(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the sketch blocks under which each set looks for similar ones, and the index of their set.

    Small sets use each shingle as a block of its own.  Larger ones have so many more
    blocks with bits than differences that a shortage has a chance below 1e-15.  All sets
    of a size band are handled at once.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    bands = np.frexp(sizes)[1] - 1
    low = np.where((sizes < 1.25 * 2.0 ** bands) & (bands > 0), bands - 1, bands)
    keys, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in np.unique(np.concatenate([bands, low])).tolist():
        chosen = np.flatnonzero((bands == band) | (low == band))
        # The number of a set goes before its places, which leaves room for so many sets.
        at_once = 1 << max(31 - band, 0)
        for at in range(0, len(chosen), at_once):
            own = chosen[at:at + at_once]
            shingles, owner = np.concatenate([sets[i] for i in own]), np.repeat(np.arange(len(own)), sizes[own])
            if band < SINGLE_BAND:
                hashes = mix(shingles + np.uint64(band + 1))
                order = np.lexsort((hashes, owner))
            else:
                blocks = np.uint64((1 << band) if band < 8 else int(0.8 * (1 << band)))
                width = blocks * BLOCK_BITS
                bits = _parity(shingles % width + owner.astype(np.uint64) * width)
                block = bits // BLOCK_BITS
                starts = _firsts(block)
                hashes = np.bitwise_xor.reduceat(mix(bits % width + np.uint64(band << 50)), starts)
                owner = (block[starts] // blocks).astype(np.int64)
                order = np.lexsort((hashes, -np.diff(np.append(starts, len(bits))), owner))
            hashes, owner = hashes[order], owner[order]
            rank = np.arange(len(owner)) - np.searchsorted(owner, owner)
            used = rank < sizes[own][owner] // 4 + 1
            keys.append(hashes[used])
            owners.append(own[owner[used]])
    return np.concatenate(keys), np.concatenate(owners)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The short sketch as 64-bit words; its width is a power of two that follows the set's size."""
    width = min(max(1 << len(shingles).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])
    toggled = np.bincount(((shingles >> np.uint64(40)) % np.uint64(width)).astype(np.int64), minlength=width)
    return np.packbits(toggled % 2 == 1).view(np.uint64)


def _fold(words: np.ndarray, length: int) -> np.ndarray:
    """A sketch as it would be at a smaller width: halves are laid over one another."""
    while len(words) > length:
        words = words[:len(words) // 2] ^ words[len(words) // 2:]
    return words


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and name of each text's set; keys and sketch too, where a set first occurs in the partition."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            sets = list(shingle_sets(part.column("text")))
            names = [_name(s) if len(s) else None for s in sets]
            new = []
            for i, name in enumerate(names):
                if name is not None and name not in seen:
                    seen.add(name)
                    new.append(i)
            keys, owners = block_keys([sets[i] for i in new])
            order, counts = np.argsort(owners, kind="stable"), np.zeros(len(sets) + 1, np.int64)
            counts[np.array(new, np.int64) + 1] = np.bincount(owners, minlength=len(new))
            sketches: list[bytes | None] = [None] * len(sets)
            for i in new:
                sketches[i] = sketch(sets[i]).tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc"), pa.array([len(s) for s in sets], pa.int64()), pa.array(names, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(counts), pa.int32()), pa.array(keys[order].view(np.int64))),
                 pa.array(sketches, pa.binary())],
                ["doc", "n", "name", "keys", "sketch"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a key and are alike in size, from rows with all of a key's rows in one partition.

    Long lists are cut into chunks and every two chunks meet, so that no list exceeds 2 x CHUNK.
    """
    columns = [[], [], []]
    for batch in batches:
        for own, column in zip(columns, batch.columns, strict=True):
            own.append(column.to_numpy(zero_copy_only=False))
    if not columns[0]:
        return
    key, name, n = (np.concatenate(c) for c in columns)
    order = np.lexsort((name, n, key))
    key, name, n = key[order], name[order], n[order]
    new = np.concatenate([[True], (key[1:] != key[:-1]) | (name[1:] != name[:-1])])
    key, name, n = key[new], name[new], n[new]
    # A gap in size over a quarter separates sets that cannot be similar.
    border = np.concatenate([[True], (key[1:] != key[:-1]) | (4 * n[1:] > 5 * n[:-1])])
    starts = np.flatnonzero(border)
    ends = np.append(starts[1:], len(key))
    made, seen = [], set()
    for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
        cuts = range(a, b, CHUNK)
        for i in cuts:
            for j in cuts:
                if j == i or j > i and 4 * n[j] <= 5 * n[min(i + CHUNK, b) - 1]:
                    own = np.unique(np.concatenate([name[i:min(i + CHUNK, b)], name[j:min(j + CHUNK, b)]]))
                    mark = own.tobytes()
                    if mark not in seen:
                        seen.add(mark)
                        made.append(own)
        if len(made) >= 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(made, pa.list_(pa.int64()))], ["names"])
            made = []
    yield pa.RecordBatch.from_arrays([pa.array(made, pa.list_(pa.int64()))], ["names"])


def spread(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links from each item to the first of its component, for components of two and more.

    ``linked(i, others)`` tells which others are linked with i.  Every item is compared
    with those that no component has reached yet, so no component is missed and pairs
    inside one are mostly skipped.
    """
    links, left = [], np.arange(count)
    while len(left) > 1:
        root, left = int(left[0]), left[1:]
        reached = [root]
        while reached and len(left):
            near = linked(reached.pop(), left)
            found = left[near].tolist()
            links += [(root, i) for i in found]
            reached += found
            left = left[~near]
    return links


def _likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each list that the short sketches do not rule out."""
    for batch in batches:
        made: list[tuple[int, int]] = []
        for rows in batch.column("sets"):
            names, sizes, sketches = (rows.values.field(k) for k in ("name", "n", "sketch"))
            words = [np.frombuffer(s, np.uint64) for s in sketches.to_pylist()]
            least = min(map(len, words))
            table = np.stack([_fold(w, least) for w in words])
            n, names = sizes.to_numpy(), names.to_numpy()

            def close(i: int, others: np.ndarray, table=table, n=n) -> np.ndarray:
                apart = np.bitwise_count(table[others] ^ table[i]).sum(axis=1, dtype=np.int64)
                a, b = n[i], n[others]
                return (9 * apart <= a + b) & (4 * np.maximum(a, b) <= 5 * np.minimum(a, b))

            made += [(names[i], names[j]) for i, j in spread(len(n), close)]
        pairs = np.array(made, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def _exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of texts whose shingle sets have a Jaccard index of 0.8 or more."""
    for batch in batches:
        made: list[tuple[int, int]] = []
        for rows in batch.column("texts"):
            # A repeated key brings along texts that do not belong to the name.
            named = zip(rows.values.field("name").to_pylist(), shingle_sets(rows.values.field("text")), strict=True)
            names, sets = zip(*((name, own) for name, own in named if _name(own) == name), strict=True)
            n = np.array([len(s) for s in sets])
            codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
            starts = np.concatenate([[0], np.cumsum(n)])
            mark = np.zeros(int(codes.max()) + 1, bool)

            def similar(i: int, others: np.ndarray, codes=codes, starts=starts, mark=mark, n=n) -> np.ndarray:
                own = codes[starts[i]:starts[i + 1]]
                mark[own] = True
                near = 4 * np.maximum(n[i], n[others]) <= 5 * np.minimum(n[i], n[others])
                for at in np.flatnonzero(near):
                    j = others[at]
                    both = int(np.count_nonzero(mark[codes[starts[j]:starts[j + 1]]]))
                    near[at] = 100 * both >= 80 * (n[i] + n[j] - both)
                mark[own] = False
                return near

            made += [(names[i], names[j]) for i, j in spread(len(n), similar)]
        pairs = np.array(made, np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked if their sets of lower-cased five-word shingles have a Jaccard
    index of 0.8 or more; the component is named after its smallest key.  Texts with
    fewer words are one shingle; null texts and texts without words have none and stay
    alone.  Equal sets are joined first and go on as one.  Keys are integers; texts under a
    repeated key are compared each by itself, and texts without a key are linked with
    equal ones only.
    """
    prepare(docs.sparkSession)
    signed = materialize(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")).mapInArrow(
        _sign, "doc long, n long, name long, keys array<long>, sketch binary"))
    sets = materialize(signed.where("n > 0").groupBy("name").agg(F.min("doc").alias("doc")))

    lists = (signed.select(F.explode("keys").alias("key"), "name", "n").repartition("key")
             .mapInArrow(_groups, "names array<long>").distinct())
    short = signed.where("sketch IS NOT NULL").groupBy("name").agg(F.first("n").alias("n"), F.first("sketch").alias("sketch"))
    members = lists.select(F.xxhash64("names").alias("list"), F.explode("names").alias("name"))
    likely = (members.join(short, "name").groupBy("list")
              .agg(F.sort_array(F.collect_list(F.struct("name", "n", "sketch"))).alias("sets")).select("sets")
              .mapInArrow(_likely, "a long, b long").distinct())

    links = materialize(_verified(docs.select(F.col(key).alias("doc"), F.col(text).alias("text")),
                                  sets, materialize(components(likely))))
    roots = components(links)
    named = signed.select("doc", "n", "name").join(roots, signed["name"] == roots["node"], "left").select(
        "doc", "n", F.coalesce("root", "name").alias("root"))
    smallest = (sets.join(roots, sets["name"] == roots["node"]).groupBy("root").agg(F.min("doc").alias("least"))
                .unionByName(sets.join(roots, sets["name"] == roots["node"], "left_anti")
                             .select(F.col("name").alias("root"), F.col("doc").alias("least"))))
    return named.join(smallest, "root", "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"), F.coalesce("least", "doc").alias("component_id"))


def _verified(docs: DataFrame, sets: DataFrame, groups: DataFrame) -> DataFrame:
    """Exact links within the groups of likely similar sets, of which large ones are dealt out in chunks."""
    sizes = groups.groupBy("root").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks"))
    own = F.pmod(F.xxhash64("name"), F.col("chunks")).cast("int")
    cells = (groups.withColumnRenamed("node", "name").join(sets, "name").join(sizes, "root")
             .select("root", "name", "doc", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
             .select("root", "name", "doc", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    return (docs.join(broadcast_if_small(cells), "doc").groupBy("root", "i", "j")
            .agg(F.sort_array(F.collect_list(F.struct("name", "text"))).alias("texts")).select("texts")
            .mapInArrow(_exact, "a long, b long").distinct())
