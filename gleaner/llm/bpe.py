"""Byte-level BPE encoding by dynamic programming over prefixes, and decoding.

For every prefix of a piece of text, exactly one token can end its encoding. A token is the right one if the token
that ends the prefix before it stays apart from it, which depends on the two tokens alone. Prefixes are tried with
the longest tokens first, and those that lead nowhere are remembered, so that each is left at most once. This gives
the ids of a piece without merging anything.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# The split pattern of byte-level BPE vocabularies of this family.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
LOOSE_BLANK = re.compile(r" (?=\s|$)")
# Entries of a worker's caches that were used lately; as many older ones stay until these are full.
CACHED_CHUNKS, CACHED_PIECES, CACHED_PAIRS = 160_000, 60_000, 100_000
CACHED_LETTERS = 32  # longer strings are rare and encoded anew each time
TEXTS_AT_ONCE = 500


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabulary files."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


class _Recent(dict):
    """Computes values for keys and keeps those used lately; its memory is bounded."""

    def __init__(self, compute: Callable, size: int) -> None:
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
            if isinstance(key, str) and len(key) > CACHED_LETTERS:
                return value
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value


class Vocabulary:
    """Tokens, merges and special tokens of a vocabulary file's text."""

    def __init__(self, definition: str) -> None:
        settings = json.loads(definition)
        byte_of = {letter: b for b, letter in enumerate(byte_letters())}
        ids = settings["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        self.tokens = [b""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in ids.items():
            self.tokens[i] = bytes(byte_of[c] for c in token) if token not in self.special else token.encode()
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        self.merged_at: dict[tuple[int, int], int] = {}
        self.made_at = [-1] * len(self.tokens)
        self.halves = [(i, i) for i in range(len(self.tokens))]
        for rank, merge in enumerate(settings["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, made = (ids[left], ids[right]), ids[left + right]
            self.merged_at[pair] = rank
            if self.made_at[made] < 0:
                self.made_at[made], self.halves[made] = rank, pair
        self.token_at = {self.tokens[i]: i for token, i in ids.items() if token not in self.special}
        # How long a token that begins with three given bytes can be.
        self.reach: dict[bytes, int] = {}
        for token in self.token_at:
            self.reach[token[:3]] = max(len(token), self.reach.get(token[:3], 0))
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.apart = _Recent(lambda pair: self.stay_apart(pair >> 32, pair & 0xFFFFFFFF), CACHED_PAIRS)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves two tokens that stand side by side as they are.

        Goes back through the merges that made the two, the latest first, and looks for an earlier merge across
        their border. Among equal merges the left one comes first.
        """
        before = len(self.merged_at)
        while True:
            if self.merged_at.get((left, right), before) < before:
                return False
            made_left, made_right = self.made_at[left], self.made_at[right]
            if made_left < 0 and made_right < 0:
                return True
            if made_left > made_right:
                before, left = made_left, self.halves[left][1]
            else:
                before, right = made_right + 1, self.halves[right][0]

    def encode_piece(self, piece: str) -> list[int]:
        data, token_at, reach, apart = piece.encode(), self.token_at, self.reach, self.apart
        size = len(data)
        ids: list[int] = []
        starts: list[int] = []
        dead: set[int] = set()  # places from which no encoding goes on
        start, end = 0, reach.get(data[:3], 2)
        while start < size:
            if end > size:
                end = size
            token = token_at.get(data[start:end])
            if token is not None and end not in dead and (not ids or apart[ids[-1] << 32 | token]):
                ids.append(token)
                starts.append(start)
                start, end = end, end + reach.get(data[end : end + 3], 2)
            elif end > start + 1:
                end -= 1
            else:
                dead.add(start)
                ids.pop()
                start, end = starts.pop(), start - 1
        return ids


class _Encoder:
    """Ids, as bytes of 32-bit integers, of whole texts."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pieces = _Recent(lambda piece: array("i", vocabulary.encode_piece(piece)).tobytes(), CACHED_PIECES)
        # Text that follows a blank and reaches to the next blank.
        self.chunks = _Recent(lambda chunk: self.encode(" " + chunk), CACHED_CHUNKS)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode_text(self, text: str) -> bytes:
        special = self.vocabulary.special_pattern
        if special and special.search(text):
            return b"".join(
                np.int32(self.vocabulary.special[part]).tobytes() if part in self.vocabulary.special else self.encode_text(part)
                for part in special.split(text)
            )
        if LOOSE_BLANK.search(text):
            return self.encode(text)
        # Every blank stands right before other text, where a new piece always starts.
        first, *chunks = text.split(" ")
        return self.encode(first) + b"".join(map(self.chunks.__getitem__, chunks))


_loaded: dict[int, _Encoder] = {}


def _worker_encoder(shared) -> _Encoder:
    """The encoder of a broadcast vocabulary file, built once per Python worker."""
    definition = shared.value
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = _Encoder(Vocabulary(definition))
    return _loaded[key]


def _slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The rows of all batches, a few at a time; an empty batch stays one."""
    for batch in batches:
        for start in range(0, max(1, len(batch)), TEXTS_AT_ONCE):
            yield batch.slice(start, TEXTS_AT_ONCE)


class BytePairs:
    """Encoder and decoder of one vocabulary file, for use on columns.

    The file (a few MB, whatever the corpus) is read once where the job is built and broadcast.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _worker_encoder(shared)
            for texts in _slices(batches):
                ids = [encoder.encode_text(text.as_py() or "") for text in texts]
                offsets = np.cumsum([0, *(len(i) // 4 for i in ids)]).astype(np.int32)
                yield pa.ListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), dtype=np.int32)))

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tokens = _worker_encoder(shared).vocabulary.tokens
            for lists in _slices(batches):
                texts = (b"".join(map(tokens.__getitem__, ids.values.to_numpy(zero_copy_only=False).tolist())) if ids.is_valid else b"" for ids in lists)
                yield pa.array([text.decode("utf-8", "replace") for text in texts], pa.string())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column | str) -> Column:
        """Ids of whole texts; a special token's string becomes its id; null and empty texts have no ids."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text of token ids, special tokens included; bytes that are no UTF-8 become the replacement sign."""
        return self._decode(ids)


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with ``ids``, the token ids of each whole text; other columns and all rows are kept."""
    return documents.withColumn("ids", BytePairs(documents.sparkSession, vocabulary).encode("text"))


def token_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """Encodes every text, decodes its ids again, and returns the digests of both with the number of tokens."""
    pairs = BytePairs(documents.sparkSession, vocabulary)
    encoded = documents.select("doc_id", pairs.encode("text").alias("ids"))
    summed = encoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"))
    decoded = summed.select("doc_id", "n_tokens", "ids_sha256", pairs.decode("ids").alias("text"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
