"""Finds passwords, keys and tokens in texts: three fixed patterns and a learned tagger for what they miss.

The tagger is a linear-chain conditional random field. It labels every token as the begin of a secret, its inside
or outside, from the shapes of the token and its neighbours, telling words near it ("password", "bearer"), and how
much the whole text looks like code. It learns from texts of the corpus, into some of which made-up secrets and
harmless look-alikes were written.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGNED_WORDS = ("passw", "secret", "token", "api")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "tagged")
SPANS = "array<struct<kind: string, start: int, stop: int>>"

# Long strings are cut into tokens of 16 characters. The blank before a token belongs to it.
TOKEN = re.compile(r"\s?(?:[\w+/-]{1,16}|[^\w\s+/-])")
TELLING_WORDS = "password passwd pwd passphrase secret token key apikey api_key bearer auth authorization credential credentials private signature license".split()
TELLING_KINDS = {word: 1 + i for i, word in enumerate(TELLING_WORDS)}
NUMBERS = re.compile(r"\d+")
OFFSETS = range(-3, 3)  # tokens whose kinds a label depends on
OTHER_MARK = 1 + len(TELLING_WORDS)
MARKS = {mark: OTHER_MARK + 1 + i for i, mark in enumerate("=:\"'.@,")}
FIRST_SHAPE = OTHER_MARK + 1 + len(MARKS)
AFTER_BLANK = FIRST_SHAPE + 32 * 12
N_KINDS = 2 * AFTER_BLANK
TEXT_KINDS = 8
OUTSIDE, BEGIN, INSIDE = range(3)

SAMPLE_DOCUMENTS = 600  # texts to learn from
SAMPLE_LETTERS = 1500  # of each of them, from its middle
WINDOW = 32  # tokens of a training example
CACHED_TOKENS = 200_000


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """What the fixed patterns find, as (kind, start, end) by start, then kind."""
    found = []
    lower = text.lower()
    if any(word in lower for word in ASSIGNED_WORDS):
        found += [("assign", m.start(), m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


class TokenKinds(dict):
    """The kind of a token: a telling word, a mark, or a shape (letters, signs, length, numbers in it)."""

    def __missing__(self, found: str) -> int:
        token = found.lstrip()
        length = (len(token) >= 4) + (len(token) >= 8) + (len(token) >= 16)
        kind = TELLING_KINDS.get(token.lower())
        if kind is None and len(token) == 1 and not token.isalnum():
            kind = MARKS.get(token, OTHER_MARK)
        elif kind is None:
            letters = token.isalpha()
            numbers = 0 if letters else len(NUMBERS.findall(token))
            flags = (token != token.upper()) + 2 * (token[1:] != token[1:].lower()) + 4 * (numbers > 0) + 8 * (not letters and not token.isalnum()) + 16 * (not token.isascii())
            kind = FIRST_SHAPE + flags * 12 + length * 3 + min(2, max(0, numbers - 1))
        if len(self) >= CACHED_TOKENS:
            self.clear()
        self[found] = kind = kind + AFTER_BLANK * (len(token) < len(found))
        return kind


def features(kinds: np.ndarray) -> np.ndarray:
    """Rows of the weight table that speak for each token's label."""
    padded = np.zeros(len(kinds) + len(OFFSETS) - 1, dtype=np.int64)
    padded[-OFFSETS.start : len(kinds) - OFFSETS.start] = kinds
    near = [padded[i : i + len(kinds)] + i * N_KINDS for i in range(len(OFFSETS))]
    plain = kinds % AFTER_BLANK
    marks = ((plain > len(TELLING_WORDS)) & (plain < FIRST_SHAPE)).mean() if len(kinds) else 0
    telling = bool(((plain > 0) & (plain <= len(TELLING_WORDS))).any())
    text_kind = len(OFFSETS) * N_KINDS + int(np.searchsorted((0.1, 0.2, 0.35), marks)) * 2 + telling
    return np.stack([*near, np.full(len(kinds), text_kind)])


@dataclass
class SecretTagger:
    """Learned weights; a few kB, whatever the corpus."""

    weights: np.ndarray
    moves: np.ndarray

    def label(self, kinds: np.ndarray) -> list[tuple[int, int]]:
        """The best labelling's secrets as (first token, token after the last).

        Only stretches of tokens that together could outweigh being outside are decoded; all others are outside
        in the best labelling of the whole text anyway.
        """
        near = features(kinds)
        scores = np.stack([sum(own[row] for row in near) for own in self.weights], axis=1)
        scores -= scores[:, :1]
        moves = self.moves - self.moves[0, 0]
        inner = moves[1:, 1:].max()
        gains = scores[:, 1:].max(axis=1) + inner
        needed = inner - moves[0, 1:].max() - moves[1:, 0].max()
        sums = np.concatenate([[0], np.cumsum(gains)])
        up_to = sums[1:] - np.minimum.accumulate(sums)[:-1]
        onwards = np.maximum.accumulate(sums[::-1])[::-1][1:] - sums[:-1]
        open_tokens = np.flatnonzero(up_to + onwards - gains >= needed - 1e-6)
        if not len(open_tokens):
            return []
        found = []
        for part in np.split(open_tokens, np.flatnonzero(np.diff(open_tokens) > 1) + 1):
            labels = best_path(scores[part], moves)
            start = None
            for place, label in zip([*part.tolist(), int(part[-1]) + 1], [*labels, OUTSIDE], strict=True):
                if start is not None and label != INSIDE:
                    found.append((start, place))
                    start = None
                if label != OUTSIDE and start is None:
                    start = place
        return found


def best_path(scores: np.ndarray, moves: np.ndarray) -> list[int]:
    """The labels with the highest total score (Viterbi); what comes before and after is outside."""
    reached, back = moves[0] + scores[0], []
    for own in scores[1:]:
        ways = reached[:, None] + moves
        back.append(ways.argmax(axis=0))
        reached = ways.max(axis=0) + own
    path = [int((reached + moves[:, 0]).argmax())]
    for came_from in reversed(back):
        path.append(int(came_from[path[-1]]))
    return path[::-1]


def training_examples(texts: list[str], seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows and labels of windows of tokens, half of them with a made-up secret or look-alike written in."""
    draw = random.Random(seed)
    alphabets = (string.hexdigits[:16], string.ascii_letters + string.digits, string.ascii_letters + string.digits + "-_/+", string.ascii_uppercase + string.digits)
    kinds_of = TokenKinds()
    rows, labels = [], []

    def any_of(alphabet: str, low: int, high: int) -> str:
        return "".join(draw.choices(alphabet, k=draw.randint(low, high)))

    for text in texts:
        words = text.split()
        for at in range(0, len(words), WINDOW):
            lead, chance = draw.choice((0, 12, 12, 12)), draw.random()
            before, after, said, secret = " ".join(words[at : at + lead]), " ".join(words[at + lead : at + WINDOW]), "", ""
            if chance < 0.35:  # made-up credentials
                secret = any_of(draw.choice(alphabets), 12, 64)
                if draw.random() < 0.2:
                    secret += f".{any_of(alphabets[1], 8, 40)}.{any_of(alphabets[2], 8, 40)}"
                quote = draw.choice(("", '"', "'"))
                said = draw.choice(TELLING_WORDS) + draw.choice((" = ", "=", ": ", ":", " ")) + quote + secret + quote
            elif chance < 0.5:  # harmless strings that look a little like them
                ordinary = draw.choice(words)
                said = draw.choice((
                    any_of(string.digits, 8, 20), f"{ordinary}-{any_of(string.digits, 1, 6)}", f"https://{ordinary}.example.org/{ordinary}/{any_of(string.digits, 1, 8)}",
                    f"{draw.choice(TELLING_WORDS)} {ordinary}", f"{ordinary} = {any_of(string.digits, 1, 5)}", f"{ordinary}_{ordinary}", f"{any_of(string.ascii_uppercase, 2, 4)}-{any_of(string.digits, 2, 6)}",
                ))
            whole = f"{before} {said} {after}"
            spans = [(start, stop) for _, start, stop in base_spans(before + " " * (len(whole) - len(before)))]
            if secret:
                start = len(before) + 1 + said.index(secret)
                spans.append((start, start + len(secret)))
            tokens = list(TOKEN.finditer(whole))
            inside = np.array([sum(i + 1 for i, (a, b) in enumerate(spans) if a < t.end() <= b) for t in tokens], dtype=np.int64)
            found = np.where(inside == 0, OUTSIDE, np.where(np.diff(inside, prepend=0) != 0, BEGIN, INSIDE))
            own = features(np.fromiter((kinds_of[t[0]] for t in tokens), dtype=np.int64, count=len(tokens)))
            for start in range(0, len(tokens) - WINDOW + 1, WINDOW):
                rows.append(own[:, start : start + WINDOW])
                labels.append(found[start : start + WINDOW])
    return np.array(rows, dtype=np.int64).reshape(-1, len(OFFSETS) + 1, WINDOW), np.array(labels, dtype=np.int64).reshape(-1, WINDOW)


def fit_tagger(texts: list[str], steps: int = 60, rate: float = 0.5, penalty: float = 1e-5) -> SecretTagger:
    """Maximizes the likelihood of the training labels (Adam over the whole sample, forward and backward sums)."""
    rows, labels = training_examples(texts)
    n, size = len(rows), len(OFFSETS) * N_KINDS + TEXT_KINDS
    weights, moves = np.zeros((3, size)), np.zeros((3, 3))
    if not n:
        weights[1:] = -10.0  # nothing learned: everything is outside
        return SecretTagger(weights, moves)
    # Arrays go by token place, label, then example.
    rows, truth = rows.transpose(1, 2, 0).reshape(len(OFFSETS) + 1, -1), np.eye(3)[labels].transpose(1, 2, 0)
    seen_moves = np.bincount((labels[:, :-1] * 3 + labels[:, 1:]).ravel(), minlength=9).reshape(3, 3)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (weights, moves)]
    for step in range(1, steps + 1):
        scores = np.stack([sum(own[row] for row in rows) for own in weights]).reshape(3, WINDOW, n).transpose(1, 0, 2)
        likely, step_to = np.exp(scores - scores.max(axis=1, keepdims=True)), np.exp(moves)
        # Chances up to and from each token on, scaled to 1 at every token.
        forward, backward = np.empty_like(likely), np.ones_like(likely)
        forward[0] = likely[0]
        for t in range(1, WINDOW):
            forward[t] = step_to.T @ forward[t - 1] * likely[t]
            forward[t] /= forward[t].sum(axis=0)
            backward[-t - 1] = step_to @ (likely[-t] * backward[-t])
            backward[-t - 1] /= backward[-t - 1].sum(axis=0)
        chances = forward * backward
        error = chances / chances.sum(axis=1, keepdims=True) - truth
        ahead = (likely * backward)[1:]
        scale = (forward[:-1] * (step_to @ ahead)).sum(axis=1, keepdims=True)
        pairs = np.tensordot(forward[:-1] / scale, ahead, ((0, 2), (0, 2))) * step_to
        slope = np.stack([np.bincount(rows.ravel(), np.tile(error[:, y].ravel(), len(rows)), size) for y in range(3)]) / n
        for w, g, (first, second) in zip((weights, moves), (slope + penalty * weights, (pairs - seen_moves) / n + penalty * moves), moments, strict=True):
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SecretTagger(weights, moves)


def sample_texts(documents: DataFrame, n: int = SAMPLE_DOCUMENTS) -> list[str]:
    """The middle of ``n`` texts at most, chosen by a hash of their ids."""
    middle = F.substr("text", F.greatest(F.lit(1), F.length("text") / 2 - SAMPLE_LETTERS / 2).cast("int"), F.lit(SAMPLE_LETTERS))
    place = F.xxhash64("doc_id")
    texts = documents.filter("text is not null")
    # About twice as many as needed are compared, so that no task hands n texts to the driver.
    one_in = max(1, texts.count() // (2 * n))
    rows = texts.filter(F.pmod(place, F.lit(one_in)) == 0).select(place.alias("place"), middle.alias("text"))
    return [r.text for r in rows.orderBy("place", "text").limit(n).collect()]


def find_secrets(documents: DataFrame, tagger: SecretTagger) -> DataFrame:
    """``documents`` with ``secrets``: kind, start and stop (code points) of every secret, by start, then kind.

    Kinds are ``assign``, ``access`` and ``hex`` for the fixed patterns and ``tagged`` for what the tagger adds; it
    adds nothing that overlaps a span of theirs. Null texts count as empty. All rows and other columns are kept; a
    column named ``secrets`` is replaced.
    """

    @arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kinds_of = TokenKinds()
        for texts in batches:
            found = []
            for value in texts:
                text = value.as_py() or ""
                spans = base_spans(text)
                tokens = TOKEN.findall(text)
                tagged = tagger.label(np.fromiter(map(kinds_of.__getitem__, tokens), dtype=np.int64, count=len(tokens))) if tokens else []
                if tagged:
                    places = [(m.end() - len(m[0].lstrip()), m.end()) for m in TOKEN.finditer(text)]
                    added = [("tagged", places[a][0], places[b - 1][1]) for a, b in tagged]
                    spans = sorted(spans + [s for s in added if not any(s[1] < stop and start < s[2] for _, start, stop in spans)], key=lambda s: (s[1], KINDS.index(s[0])))
                found.append([{"kind": kind, "start": start, "stop": stop} for kind, start, stop in spans])
            yield pa.array(found, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])))

    return documents.withColumn("secrets", find("text"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Learns a tagger from ``documents`` and returns the secrets of each: counts by pattern, a digest, and all spans."""
    found = find_secrets(documents.select("doc_id", "text"), fit_tagger(sample_texts(documents))).select("doc_id", "secrets")

    def listed(spans: F.Column) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def number(kind: str) -> F.Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select("doc_id", *map(number, KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
