"""Periodic runs: passages that repeat the same few words over and over, and texts without the repeats.

A run is a longest stretch of words in which words a period apart are equal. Periods are searched by octave: 1,
2 to 3, 4 to 7 and so on. For each octave a document is cut into overlapping tiles whose length grows with the
period, so that even a very long document spreads over many tasks, and tiles are solved on their own. A tile has
a boundary every 2^octave words. At each boundary the words that follow are compared with the words a period
later, for all periods of the octave at once (the boundary's Z-function), and where they agree over two
boundaries the stretch is followed to its ends. Stretches that tiles cut apart are shuffled by document and
period and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.window import Window as W

from gleaner.session import cut_lineage

MIN_WORDS = 6
MIN_REPEATS = 4
TILE = 1 << 16  # words; the tiles of an octave are longer only if its periods ask for it
_KEY = "doc_id string, text_hash long"
_FRAGMENTS = "array<struct<period: long, start: long, stop: long>>"


def split_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of anything but blanks (space, tab to carriage return)."""
    return (text or "").encode().split()


class _WindowNames:
    """Numbers for all windows of 1, 2, 4, ... words: equal windows have equal numbers, and only they."""

    def __init__(self, words: np.ndarray) -> None:
        self.levels = [words.astype(np.int64)]

    def level(self, octave: int) -> np.ndarray | None:
        """Names of the windows of 2^octave words, or None if no such window occurs twice."""
        while len(self.levels) <= octave:
            last, half = self.levels[-1], 1 << (len(self.levels) - 1)
            if last is None or len(last) <= half:
                return None
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            distinct, names = np.unique(pairs, return_inverse=True)
            self.levels.append(names if len(distinct) < len(pairs) else None)
        return self.levels[octave]

    def agreement(self, left: np.ndarray, right: np.ndarray, octave: int, step: int) -> np.ndarray:
        """For how many words, fewer than 2^octave, the text agrees from ``left`` and from ``right`` on.

        Forward for ``step`` 1, backward (from the word before) for -1.
        """
        agreed = np.zeros(len(left), dtype=np.int64)
        for level in range(octave - 1, -1, -1):
            names, size = self.levels[level], 1 << level
            back = size if step < 0 else 0
            a, b = left + step * agreed - back, right + step * agreed - back
            inside = (np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(names))
            agreed += size * (inside & (names[np.where(inside, a, 0)] == names[np.where(inside, b, 0)]))
        return agreed


def solve_tile(words: np.ndarray, octaves: range, whole: bool) -> list[tuple[int, int, int]]:
    """Stretches of a tile with a period of these octaves: (smallest period, start, end).

    Left out are stretches that are too short, unless they touch an end of a tile that is only part of a text.
    """
    names = _WindowNames(words)
    found: dict[tuple[int, int], int] = {}
    for octave in octaves:
        reach = 1 << octave
        windows = names.level(octave)
        if windows is None:
            break  # longer windows don't occur twice either
        at_boundaries = windows[::reach, None]
        later = np.pad(windows, (0, 2 * reach), constant_values=-1)[reach : reach * (len(at_boundaries) + 1)]
        # Row: boundary. Column: period, from reach to 2 * reach - 1.
        agree = later.reshape(-1, reach) == at_boundaries
        twice = agree[:-1] & agree[1:]
        if not twice.any():
            continue
        edges = np.diff(np.pad(agree, ((1, 1), (0, 0))).astype(np.int8), axis=0)
        columns, firsts = np.nonzero(edges.T == 1)
        lasts = np.nonzero(edges.T == -1)[1]
        long = lasts - firsts >= 2
        periods, begin, end = columns[long] + reach, firsts[long] * reach, lasts[long] * reach
        begin = begin - names.agreement(begin, begin + periods, octave, -1)
        end = end + names.agreement(end, end + periods, octave, 1) + periods
        for period, start, stop in zip(periods.tolist(), begin.tolist(), end.tolist(), strict=True):
            length = stop - start
            if length >= max(MIN_WORDS, MIN_REPEATS * period) or not whole and (start == 0 or stop == len(words)):
                found[start, stop] = min(period, found.get((start, stop), period))
    return [(period, start, stop) for (start, stop), period in found.items()]


def octaves_of(n_words: int) -> int:
    """How many octaves hold periods that fit into ``n_words`` often enough."""
    return max(0, (n_words // MIN_REPEATS).bit_length())


def cut_tiles(n_words: int, tile: int = TILE) -> Iterator[tuple[range, int, int]]:
    """Octaves, start and end of every tile of a text; neighbours share five times the longest half octave."""
    octaves = octaves_of(n_words)
    shared = max(1, (tile // 16).bit_length() - 1)  # octaves from 0 whose tiles have the usual length
    for group in [range(min(shared, octaves)), *(range(k, k + 1) for k in range(shared, octaves))]:
        if group:
            overlap = 5 << (group.stop - 1)
            step = max(tile, 2 * overlap) - overlap
            for start in range(0, max(1, n_words - overlap), step):
                yield group, start, min(n_words, start + step + overlap)


def word_numbers(words: list[bytes]) -> np.ndarray:
    """One number per word; equal words have equal numbers."""
    numbers = {word: i for i, word in enumerate(set(words))}
    return np.fromiter(map(numbers.__getitem__, words), dtype=np.int32, count=len(words))


def _fragments(rows: list[list[tuple[int, int, int]]]) -> pa.Array:
    return pa.array([[dict(zip(("period", "start", "stop"), r, strict=True)) for r in found] for found in rows], pa.list_(pa.struct([(c, pa.int64()) for c in ("period", "start", "stop")])))


def find_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """All runs of ``documents`` (``doc_id``, ``text``): ``doc_id``, ``text_hash``, ``start``, ``length``, ``period``.

    ``start`` counts words from 0; ``text_hash`` tells texts apart that share an id. A run has at least six words
    and four times its period. Repeated rows give their runs once; null and empty texts have none.
    """

    def first_look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Solves texts of one tile; hands out the tiles of longer ones."""
        schema = pa.schema([("doc_id", pa.string()), ("text_hash", pa.int64()), ("first", pa.int64()), ("octave", pa.int32()), ("octaves", pa.int32()), ("words", pa.list_(pa.int32())), ("found", _fragments([]).type)])
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text_hash, text in zip(*(batch[c] for c in ("doc_id", "text_hash", "text")), strict=True):
                words = split_words(text.as_py())
                if len(words) < MIN_WORDS:
                    continue
                numbers = word_numbers(words)
                if len(words) <= tile:
                    found = solve_tile(numbers, range(octaves_of(len(words))), whole=True)
                    if found:
                        rows.append((doc_id.as_py(), text_hash.as_py(), 0, 0, 0, None, found))
                    continue
                for octaves, start, stop in cut_tiles(len(words), tile):
                    row = (doc_id.as_py(), text_hash.as_py(), start, octaves.start, octaves.stop, numbers[start:stop])
                    yield pa.RecordBatch.from_arrays([*(pa.array([v], f.type) for v, f in zip(row, schema, strict=False)), _fragments([[]])], schema=schema)
            columns = list(zip(*rows, strict=True)) or [()] * 7
            yield pa.RecordBatch.from_arrays([*(pa.array(v, f.type) for v, f in zip(columns[:6], schema, strict=False)), _fragments(columns[6])], schema=schema)

    @arrow_udf(_FRAGMENTS)
    def solve(octave: pa.Array, octaves: pa.Array, words: pa.Array) -> pa.Array:
        tiles = zip(octave.to_pylist(), octaves.to_pylist(), words, strict=True)
        return _fragments([solve_tile(tile.values.to_numpy(), range(a, b), whole=False) for a, b, tile in tiles])

    texts = documents.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    looked = cut_lineage(texts.mapInArrow(first_look, f"{_KEY}, first long, octave int, octaves int, words array<int>, found {_FRAGMENTS}"), "tiles")
    tiles = looked.filter("words is not null").repartition("doc_id", "octave", "first")
    solved = tiles.select("doc_id", "text_hash", "first", solve("octave", "octaves", "words").alias("found"))
    fragments = looked.filter("words is null").select("doc_id", "text_hash", "first", "found").union(solved).select("doc_id", "text_hash", "first", F.inline("found"))
    fragments = fragments.select("doc_id", "text_hash", "period", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("stop")).alias("stop"))

    # Fragments of one run share at least a period of words; different runs of a period share fewer.
    in_order = W.partitionBy("doc_id", "text_hash", "period").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(W.unboundedPreceding, -1))
    opens = fragments.withColumn("opens", F.coalesce((reached < F.col("start") + F.col("period")).cast("int"), F.lit(1)))
    joined = opens.withColumn("run", F.sum("opens").over(in_order.rowsBetween(W.unboundedPreceding, 0))).groupBy("doc_id", "text_hash", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    # Tiles of different octaves find the same run with a period and its multiples.
    runs = joined.groupBy("doc_id", "text_hash", "start", (F.col("stop") - F.col("start")).alias("length")).agg(F.min("period").alias("period"))
    return runs.filter(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period")))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run (start, length, period) contains after its first period."""
    kept = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [word for word, keep in zip(words, kept.tolist(), strict=True) if keep]


def collapse_runs(documents: DataFrame, tile: int = TILE) -> DataFrame:
    """``documents`` with ``runs`` and ``collapsed``, the text without the repeats of its runs.

    ``runs`` lists start, length and period (in words) by start, then period. Words of ``collapsed`` are joined by
    one blank. Null texts count as empty; all rows are kept, and so are other columns but those named ``runs`` and
    ``collapsed``, which are replaced.
    """

    @arrow_udf("string")
    def collapse(texts: pa.Array, runs: pa.Array) -> pa.Array:
        collapsed = []
        for text, found in zip(texts, runs, strict=True):
            words, found = split_words(text.as_py()), found.as_py()
            collapsed.append(b" ".join(without_repeats(words, [(r["start"], r["length"], r["period"]) for r in found]) if found else words).decode())
        return pa.array(collapsed, pa.string())

    runs = find_runs(documents, tile).groupBy(F.col("doc_id").alias("run_doc"), F.col("text_hash").alias("run_text")).agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("found"))
    whole = documents.select(F.struct(*documents.columns).alias("row"))
    # Runs grow with the corpus, so that they are never broadcast.
    joined = whole.join(runs.hint("merge"), F.col("row.doc_id").cast("string").eqNullSafe(F.col("run_doc")) & (F.xxhash64("row.text") == F.col("run_text")), "left")
    listed = F.coalesce(F.transform("found", lambda r: F.struct(r["start"].alias("start"), r["length"].alias("length"), r["period"].alias("period"))), F.expr("cast(array() as array<struct<start: long, length: long, period: long>>)"))
    kept = [F.col("row")[c].alias(c) for c in documents.columns if c not in ("runs", "collapsed")]
    return joined.select("row", listed.alias("runs")).select(*kept, "runs", collapse("row.text", "runs").alias("collapsed"))


def run_digests(documents: DataFrame) -> DataFrame:
    """Number of runs of each text, its most repetitive run, and digests of all runs and of the collapsed text."""

    @arrow_udf("struct<start: long, length: long, period: long, exponent_milli: long>")
    def strongest(runs: pa.Array) -> pa.Array:
        best = []
        for found in runs:
            listed = [(Fraction(r["length"], r["period"]), -r["start"], -r["period"], r["length"]) for r in found.as_py()]
            exponent, start, period, length = max(listed, default=(None, 0, 0, 0))
            best.append({"start": -start, "length": length, "period": -period, "exponent_milli": 1000 * length // -period} if listed else None)
        return pa.array(best, pa.struct([(c, pa.int64()) for c in ("start", "length", "period", "exponent_milli")]))

    lines = F.transform("runs", lambda r: F.format_string("%d,%d,%d\n", r["start"], r["length"], r["period"]))
    found = collapse_runs(documents.select("doc_id", "text")).withColumn("best", strongest("runs"))
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*", F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
