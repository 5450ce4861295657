"""Fill-in-the-middle: cut texts at line borders and move their middle to the end.

All texts of a batch lie one after another as bytes.  Moving a part of a text shifts each
of its bytes by the same distance, so the shifts of all bytes are the running sum of an
array that is zero but where a part begins.  One scatter writes the outputs, and a gather
by the same shifts takes the texts back out of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ticksmith.llm.text import PIECE_BYTES, flat_bytes
from ticksmith.llm.workers import prepare

PREFIX, SUFFIX, MIDDLE = MARKS = ("<P>", "<S>", "<M>")
MARK = len(PREFIX)
FORMS = ("plain", "psm", "spm")
# The order in which each form writes prefix (0), suffix (1) and middle (2), each after its mark.
ORDER = {"psm": (0, 1, 2), "spm": (1, 0, 2)}

SHAPE = "n_lines long, form string, prefix_chars long, middle_chars long, output string"


def _shifts(at: np.ndarray, by: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """How far each of ``size`` bytes moves, from parts that begin ``at`` sorted places and move ``by`` some distance.

    Comes in slices with their first place, so that a long text needs no array of its length.
    """
    step, carry = np.diff(by, prepend=0), 0
    for begin in range(0, size, PIECE_BYTES):
        end = min(begin + PIECE_BYTES, size)
        shift = np.zeros(end - begin, np.int64)
        own = slice(*np.searchsorted(at, [begin, end]))
        np.add.at(shift, at[own] - begin, step[own])
        shift[0] += carry
        np.cumsum(shift, out=shift)
        carry = int(shift[-1])
        yield begin, shift


def _texts(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts.astype(np.int64)), pa.py_buffer(data))


def _chars(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Code points between places, each of which is a border between code points."""
    return np.array([np.count_nonzero((data[a:b] & 0xC0) != 0x80) for a, b in zip(begin, end, strict=True)], np.int64)


def _layout(parts: np.ndarray, form: np.ndarray) -> np.ndarray:
    """Where prefix, suffix and middle begin in each output, given their lengths; a column each."""
    begin = np.zeros_like(parts)
    for code, order in enumerate(ORDER.values(), 1):
        rows, at = form == code, 0
        for part in order:
            begin[rows, part] = at + MARK
            at = begin[rows, part] + parts[rows, part]
    return begin


def arrange(texts: pa.Array, draws: list[np.ndarray], rate: int, spm_rate: int) -> pa.StructArray:
    """The output of every text of a batch, with its form and the sizes of its parts.

    ``draws`` are four arrays of unsigned random numbers: two for the cuts, one each for whether
    to cut at all and for the form.
    """
    data, docs = flat_bytes(texts)
    begin, end = docs[:-1], docs[1:]
    breaks = np.flatnonzero(data == ord("\n"))
    first, last = np.searchsorted(breaks, begin), np.searchsorted(breaks, end)
    inner = last - first
    open_end = (end > begin) & (data[end - 1] != ord("\n")) if len(data) else np.zeros(len(begin), bool)
    n = inner + open_end

    def place(cut: np.ndarray) -> np.ndarray:
        after = breaks[np.minimum(first + cut - 1, len(breaks) - 1)] + 1 if len(breaks) else end
        return np.where(cut == 0, begin, np.where(cut > inner, end, after))

    cuts = np.sort(np.stack([draws[0] % (n + 1), draws[1] % (n + 1)]), axis=0)
    low, high = place(cuts[0]), place(cuts[1])
    marked = np.zeros(len(texts), bool)
    for mark in MARKS:
        marked |= pc.fill_null(pc.match_substring(texts, mark), False).to_numpy(zero_copy_only=False)
    whole = (end == begin) | marked | (draws[2] % 100 >= rate)
    form = np.where(whole, 0, np.where(draws[3] % 100 < spm_rate, 2, 1))

    parts = np.stack([low - begin, end - high, high - low], axis=1)
    sizes = end - begin + np.where(whole, 0, MARK * len(MARKS))
    starts = np.concatenate([[0], np.cumsum(sizes)])
    layout = _layout(parts, form) + starts[:-1, None]
    # In the text the parts stand as prefix, middle, suffix; a plain text moves as one.
    at = np.stack([begin, low, high], axis=1)
    to = np.where(whole[:, None], at + (starts[:-1] - begin)[:, None], layout[:, [0, 2, 1]])
    out = np.zeros(int(starts[-1]), np.uint8)
    for place_, shift in _shifts(at.ravel(), (to - at).ravel(), len(data)):
        out[np.arange(place_, place_ + len(shift)) + shift] = data[place_:place_ + len(shift)]
    for part, mark in enumerate(MARKS):
        for k, byte in enumerate(mark.encode()):
            out[layout[~whole, part] - MARK + k] = byte

    def sized(a: np.ndarray, b: np.ndarray) -> pa.Array:
        return pa.array(_chars(data, np.where(whole, 0, a), np.where(whole, 0, b)), mask=whole)

    return pa.StructArray.from_arrays(
        [pa.array(n), pa.array(np.array(FORMS)[form], pa.string()), sized(begin, low), sized(low, high),
         _texts(out, starts).cast(pa.string())], ["n_lines", "form", "prefix_chars", "middle_chars", "output"])


def rebuild(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    """The texts that ``arrange`` made a batch of outputs of."""
    data, docs = flat_bytes(outputs)
    begin, end = docs[:-1], docs[1:]
    form = pc.fill_null(pc.index_in(forms.cast(pa.string()), pa.array(FORMS)), 0).to_numpy(zero_copy_only=False)
    found = np.full((len(begin), 3), -1, np.int64)
    for part, mark in enumerate(MARKS):
        # The text holds no marks, so each occurs once.
        own = pc.fill_null(pc.find_substring(outputs.cast(pa.large_binary()), mark.encode()), -1)
        found[:, part] = own.to_numpy(zero_copy_only=False)
    whole = form == 0
    starts = np.concatenate([[0], np.cumsum(end - begin - np.where(whole, 0, MARK * len(MARKS)))])
    prefix, suffix, middle = (found + MARK + begin[:, None]).T
    # Each part ends at the next mark, the middle at the end of the output.
    low = np.where(form == 1, suffix, middle) - MARK - prefix
    high = low + end - middle
    at = np.stack([starts[:-1], *(starts[:-1] + np.where(whole, 0, x) for x in (low, high))], axis=1)
    away = np.where(whole[:, None], (begin - starts[:-1])[:, None], np.stack([prefix, middle, suffix], axis=1) - at)
    out = np.zeros(int(starts[-1]), np.uint8)
    for place, shift in _shifts(at.ravel(), away.ravel(), len(out)):
        out[place:place + len(shift)] = data[np.arange(place, place + len(shift)) + shift]
    return _texts(out, starts).cast(pa.string())


def _draws(key: str, seed: int) -> Column:
    """Four unsigned 32-bit numbers that follow from ``seed`` and the key alone."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))


def transform(docs: DataFrame, rate: int = 100, spm_rate: int = 50, seed: int = 7, key: str = "doc_id",
              text: str = "text", column: str = "infilling") -> DataFrame:
    """``docs`` with a struct of the rearranged text (``output``), its ``form``, and the sizes of its parts.

    A text is cut between lines into prefix, middle and suffix.  ``psm`` writes prefix, suffix and
    middle, ``spm`` suffix, prefix and middle, each after its mark.  ``rate`` percent of the texts
    are cut, of those ``spm_rate`` percent as ``spm``.  All others stay as they are (``plain``), as do empty
    texts and those that hold a mark; null counts as empty.  Rows with the same key and text get the
    same output; a null key counts as an empty one.
    """
    prepare(docs.sparkSession)

    @F.arrow_udf(SHAPE)
    def move(texts: pa.Array, draws: pa.Array) -> pa.Array:
        numbers = draws.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4).T
        return arrange(texts, list(numbers), rate, spm_rate)

    return docs.withColumn(column, move(F.col(text), _draws(key, seed)))


def restore(docs: DataFrame, output: str | Column, form: str | Column, column: str = "restored") -> DataFrame:
    """``docs`` with the original text, exactly, from the rearranged one and its form."""
    prepare(docs.sparkSession)
    return docs.withColumn(column, F.arrow_udf(_rebuilt, "string")(output, form))


def _rebuilt(outputs: pa.Array, forms: pa.Array) -> pa.Array:
    return rebuild(outputs, forms)
