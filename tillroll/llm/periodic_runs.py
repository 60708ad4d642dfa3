"""Word sequences that a text repeats over and over, as crawled menus and looping generators leave them.

A run is a stretch of words in which every word equals the one ``period`` words
before it, over at least three periods. To find runs of any period, a text is
cut into blocks at dyadic scales. A run whose period is at least a block long
holds a whole block and that block again one period later. Where a block
occurs again is found for all distances at once: the squared differences of
block and window are summed by a convolution, computed exactly with a
number-theoretic transform, and a sum of zero marks an occurrence. Its distance
is then extended to both sides as far as the words agree.

Work grows with n log(n)**2 for n words, however often a text repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow import map_batches
from tillroll.llm.spans import WORDS, span_hashes, spans
from tillroll.llm.words import text_slices

#: A prime with roots of unity of order 2**27, and a generator of its multiplicative group.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
_P = np.uint64(PRIME)

#: Runs have at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3

#: The shortest block. It is found in every run of a smaller period, too, since runs have 24 words.
SMALLEST_BLOCK = 8

#: Numbers transformed at a time, unless a single block needs more.
TRANSFORM_SIZE = 1 << 17

SCHEMA = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def find_periodic_runs(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every run of each text, and the text without the repeats.

    Returns ``id_column``, n_words, runs (start and length in words, smallest
    period; by start, then period) and collapsed: the words that no run holds
    after its first period, joined by one space. Words are parted by spaces and
    the control characters 9 to 13, and equal only if they are byte for byte.

    A run has at least 24 words and three periods, and can't be extended. Runs
    may overlap. NULL, empty and blank texts have no words, no runs and an empty
    collapsed text. Repeated documents each give a row, NULL ids stay NULL, other
    columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for first, data, offsets in text_slices(batch["text"]):
                columns = _search_slice(data, offsets)
                yield pa.RecordBatch.from_arrays([ids.slice(first, len(offsets) - 1), *columns], ["id", "n_words", "runs", "collapsed"])

    return map_batches(texts, search, SCHEMA).withColumnRenamed("id", id_column)


def _search_slice(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
    starts, lengths, firsts = spans(data, offsets, WORDS)
    start, end, period = periodic_runs(span_hashes(data, starts, WORDS), firsts)
    text = np.searchsorted(firsts, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - firsts[text]), pa.array(end - start), pa.array(period)], ["start", "length", "period"])
    run_offsets = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
    dropped = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(dropped, start + period, 1)
    np.add.at(dropped, end, -1)
    kept = np.flatnonzero(np.cumsum(dropped[:-1]) == 0)
    return [
        pa.array(np.diff(firsts)),
        pa.ListArray.from_arrays(pa.array(run_offsets), runs),
        joined_words(data, starts[kept], lengths[kept], np.searchsorted(kept, firsts)),
    ]


def joined_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """Each text's words joined by one space."""
    sizes = lengths + 1
    filled = firsts[1:][np.diff(firsts) > 0]
    sizes[filled - 1] -= 1
    ends = np.cumsum(sizes)
    source = np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
    out = data[np.minimum(source, max(len(data) - 1, 0))]
    spaces = np.ones(len(sizes), dtype=bool)
    spaces[filled - 1] = False
    out[ends[spaces] - 1] = 32
    text_offsets = np.concatenate([[0], ends])[firsts]
    large = pa.LargeStringArray.from_buffers(len(firsts) - 1, pa.py_buffer(text_offsets.astype(np.int64)), pa.py_buffer(out))
    return large.cast(pa.string())


def periodic_runs(words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and then period.

    ``words`` holds the words of several texts as numbers, ``firsts`` each text's
    first index and the total.
    """
    found = np.zeros((3, 0), dtype=np.int64)
    longest = int(np.diff(firsts).max(initial=0))
    block = SMALLEST_BLOCK
    while longest >= LEAST_PERIODS * block:
        # distances from one block length to two, and for the shortest blocks the smaller ones, too
        for at, distance in _occurrences(words % _P, firsts, block, (0, 1) if block == SMALLEST_BLOCK else (1,)):
            found = np.concatenate([found, _extended(words, firsts, at, distance, block, found)], axis=1)
        block *= 2
    order = np.lexsort((found[2], found[1], found[0]))
    start, end, period = found[:, order]
    # one stretch is also found at multiples of its period
    single = np.ones(len(start), dtype=bool)
    single[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    start, end, period = start[single], end[single], period[single]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _blocks(firsts: np.ndarray, block: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the blocks in texts that could hold a run, with room for another occurrence, and those texts' ends."""
    room = np.diff(firsts) >= max(LEAST_WORDS, LEAST_PERIODS * least)
    begin, end = -(-firsts[:-1][room] // block), firsts[1:][room]
    count = np.maximum((end - least - block) // block - begin + 1, 0)
    text = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    return begin[text] + within, end[text]


def _occurrences(residues: np.ndarray, firsts: np.ndarray, block: int, windows: tuple[int, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(start, distance) of blocks that occur again in the same text, for each of ``windows``.

    Window w covers the distances from w block lengths to below w + 1. Each block is
    transformed once, padded with zeros: a window is two neighbouring blocks, and
    its transform their sum, with every other sign changed for the second. Sums
    are taken modulo a prime, so about one in two billion is zero by chance.
    """
    numbers, ends = _blocks(firsts, block, max(1, min(windows) * block))
    padded = np.concatenate([residues, np.zeros(4 * block - len(residues) % block, np.uint64)])
    squares = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mod(padded * padded))])
    rows = max(1, TRANSFORM_SIZE // (2 * block))
    found: dict[int, list] = {w: [np.zeros((2, 0), np.int64)] for w in windows}
    for i in range(0, len(numbers), rows):
        own, end = numbers[i : i + rows], ends[i : i + rows]
        needed = np.unique(np.concatenate([own + k for k in range(max(windows) + 2)]))
        transformed = _transform(np.ascontiguousarray(padded.reshape(-1, block)[needed].T))
        pattern = transformed[_reversal(2 * block)].take(np.searchsorted(needed, own), axis=1)
        starts = own * block
        for window in windows:
            one, two = (transformed.take(np.searchsorted(needed, own + window + k), axis=1) for k in (0, 1))
            one[:block] += two[:block]
            one[block:] += _P - two[block:]
            products = _inverse_half(_mod(_mod(one) * pattern))
            at = starts + np.arange(window * block, (window + 1) * block)[:, None]
            sums = squares[at + block] - squares[at] + (squares[starts + block] - squares[starts])
            # the inverse transform leaves out the division by its size, two blocks
            distance, column = np.nonzero(_mod(_mod(sums) * np.uint64(block)) == products)
            distance += window * block
            good = (distance > 0) & (starts[column] + distance + block <= end[column])
            found[window].append(np.stack([starts[column], distance])[:, good])
    for window in windows:
        yield tuple(np.concatenate(found[window], axis=1))


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


def _transform(blocks: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column, padded with zeros to twice its length; in bit-reversed order."""
    half = len(blocks)
    roots = _roots(2 * half)
    x = np.concatenate([blocks, _mod(blocks * roots[:, None])])
    while half := half // 2:
        pairs = x.reshape(-1, 2, half, x.shape[1])
        one, two = pairs[:, 0], pairs[:, 1]
        total = one + two
        pairs[:, 1] = _mod((one + _P - two) * roots[:: len(roots) // half][:, None])
        pairs[:, 0] = np.minimum(total, total - _P)
    return x


def _inverse_half(x: np.ndarray) -> np.ndarray:
    """The first half of each column's inverse transform, times the column's length. Overwrites x."""
    roots = _roots(len(x))
    inverse = np.concatenate([roots[:1], _P - roots[:0:-1]])
    half = 1
    while 2 * half < len(x):
        pairs = x.reshape(-1, 2, half, x.shape[1])
        one, two = pairs[:, 0], _mod(pairs[:, 1] * inverse[:: len(roots) // half][:, None])
        total, rest = one + two, one - two
        pairs[:, 0] = np.minimum(total, total - _P)
        pairs[:, 1] = np.minimum(rest, rest + _P)
        half *= 2
    return _mod(x[:half] + _mod(x[half:] * inverse[:, None]))


def _reversal(size: int) -> np.ndarray:
    """Where each value of a transform goes when its input is reversed, in bit-reversed order."""
    frequency = np.zeros(1, dtype=np.int64)
    while len(frequency) < size:
        frequency = np.concatenate([2 * frequency, 2 * frequency + 1])
    return np.argsort(frequency)[-frequency % size]


_root_tables: dict[int, np.ndarray] = {}


def _roots(size: int) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    if size not in _root_tables:
        if (PRIME - 1) % size:
            raise ValueError("a text has too many words")
        _root_tables[size] = _powers(size // 2, pow(GENERATOR, (PRIME - 1) // size, PRIME))
    return _root_tables[size]


def _extended(words: np.ndarray, firsts: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int, known: np.ndarray) -> np.ndarray:
    """Start, end and distance of the stretches around block occurrences that are long enough for a run.

    Occurrences are compared word by word first, which leaves out sums that were zero by chance.
    """
    if known.shape[1] and len(at):
        # inside a run of a shorter period all its multiples match: nothing new
        order = np.argsort(known[0])
        reach = np.concatenate([[-1], np.maximum.accumulate(known[1][order])])
        new = reach[np.searchsorted(known[0][order], at, side="right")] < at + distance + block
        at, distance = at[new], distance[new]
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    start, end, span, text, stretch = _stretches(firsts, at, distance, block)
    likely = _may_be_long(words, firsts, start, end, span, text)[stretch]
    at, distance = at[likely], distance[likely]
    exact = _agreement(words, at, at + distance, np.full(len(at), block), 1) == block
    start, end, distance, text, _ = _stretches(firsts, at[exact], distance[exact], block)
    start = start - _agreement(words, start - 1, start + distance - 1, start - firsts[text], -1)
    end = end + distance
    end = end + _agreement(words, end - distance, end, firsts[text + 1] - end, 1)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * distance)
    return np.stack([start, end, distance])[:, long]


def _stretches(firsts: np.ndarray, at: np.ndarray, distance: np.ndarray, block: int) -> tuple[np.ndarray, ...]:
    """Start, end, distance and text of each row of adjacent blocks with one distance, and the row of each block.

    Blocks must be sorted by distance, then start.
    """
    text = np.searchsorted(firsts, at, side="right") - 1
    begins = np.ones(len(at) + 1, dtype=bool)
    begins[1:-1] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + block) | (text[1:] != text[:-1])
    first, last = np.flatnonzero(begins[:-1]), np.flatnonzero(begins[1:])
    return at[first], at[last] + block, distance[first], text[first], np.cumsum(begins[:-1]) - 1


def _may_be_long(words: np.ndarray, firsts: np.ndarray, start: np.ndarray, end: np.ndarray, distance: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether stretches can be extended to the length of a run. Never False for one that can.

    Stretches are compared by hashes of their words, in a binary search. A text of
    one repeated word with a break has very many short ones.
    """
    if not len(start):
        return np.zeros(0, dtype=bool)
    powers = _powers(len(words) + 1)
    sums = np.concatenate([np.zeros(1, np.uint64), _mod(np.cumsum(_mod(words % _P * powers[:-1])))])
    need = np.maximum(LEAST_WORDS, LEAST_PERIODS * distance) - distance

    def alike(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own, other = sums[high] + _P - sums[low], sums[high + distance] + _P - sums[low + distance]
        return _mod(_mod(own) * powers[distance]) == _mod(other)

    reach = []
    for step, room in ((-1, start - firsts[text]), (1, firsts[text + 1] - distance - end)):
        low, high = np.zeros(len(start), np.int64), np.minimum(room, need)
        while (low < high).any():
            middle = (low + high + 1) // 2
            good = alike(start - middle, start) if step < 0 else alike(end, end + middle)
            low, high = np.where(good, middle, low), np.where(good, high, middle - 1)
        reach.append(low)
    return end - start + reach[0] + reach[1] >= need


def _powers(count: int, base: int = GENERATOR) -> np.ndarray:
    """The first powers of a number modulo the prime."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, _mod(powers * np.uint64(pow(base, len(powers), PRIME)))])
    return powers[:count]


def _agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray, most: np.ndarray, step: int) -> np.ndarray:
    """How many words from a and from b on are equal, going forwards or backwards, up to ``most``."""
    equal = np.zeros(len(a), dtype=np.int64)
    active, width = np.arange(len(a)), 8
    while len(active):
        ahead = equal[active][:, None] + np.arange(width)
        inside = ahead < most[active][:, None]
        i, j = a[active][:, None] + step * ahead, b[active][:, None] + step * ahead
        same = inside & (words[np.where(inside, i, 0)] == words[np.where(inside, j, 0)])
        run = np.where(same.all(axis=1), width, np.argmin(same, axis=1))
        equal[active] += run
        active = active[run == width]
        width = min(2 * width, max(8, TRANSFORM_SIZE // max(len(active), 1)))
    return equal


def periodic_run_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document, how many runs it has, its strongest one, and fingerprints of its runs and its collapsed text.

    Returns ``id_column``, n_runs, start, length, period and exponent_milli
    (thousandths of length over period, rounded down) of the run that repeats
    most often, then runs_sha256 over all runs as lines ``start,length,period``
    and collapsed_sha256. Of runs that repeat equally often the first counts, then
    the one of the shorter period. Without runs the four numbers are NULL. See
    :func:`find_periodic_runs` for odd input.
    """
    found = find_periodic_runs(docs, id_column, text_column)
    best = F.reduce(
        F.slice("runs", 2, F.greatest(F.size("runs") - 1, F.lit(0))),
        F.get("runs", F.lit(0)),
        lambda a, b: F.when(b["length"] * a["period"] > a["length"] * b["period"], b).otherwise(a),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("best", best).select(
        id_column,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
