"""Byte-level BPE with a lexicon of whole words in front of the merges.

Words that the vocabulary holds as one token are its frequent words. They are
compiled into a minimal acyclic automaton whose arcs carry numbers: their sum
along a word is the word's place in a table of ids. The automaton lies in a
memory-mapped file of each Python worker. Every other word is merged pair by
pair, so the ids are exactly those of the vocabulary's own rules.
"""

from __future__ import annotations

import heapq
import io
import json
import re
import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

#: How byte-level vocabularies of this kind cut text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                      r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: No word holds a space that follows something else than white space, but at its start.
PIECES = re.compile(r"(?<=\S) ")
#: Encoded pieces after which a worker begins to forget those it meets no more.
REMEMBERED = 60_000
#: Texts whose new words are merged together, and their characters unless one text has more.
TEXTS_AT_ONCE = 200
LETTERS_AT_ONCE = 500_000
#: Words of more bytes are merged on their own, and above LONG_WORD with a heap.
SHORT_WORD = 32
LONG_WORD = 200
#: A merge is one number, rank before id.
ID_BITS = (1 << 32) - 1
NO_MERGE = 1 << 62


def byte_letters() -> dict[str, int]:
    """The letter by which a vocabulary file writes each byte: printable ones stand for
    themselves, the others follow from U+0100 on in order."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    letters, other = {}, 256
    for byte in range(256):
        if byte in printable:
            letters[chr(byte)] = byte
        else:
            letters[chr(other)] = byte
            other += 1
    return letters


def compile_words(words: dict[bytes, int]) -> dict[str, np.ndarray]:
    """A minimal acyclic automaton of ``words``: equal endings share their states.

    ``arcs`` are sorted by state * 256 + byte; ``ends`` marks final states. The
    ``skips`` along a word add up to its place in ``ids``.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []

    def state(final: bool, arcs: list[tuple[int, int]]) -> int:
        number = known.setdefault((final, tuple(arcs)), len(states))
        if number == len(states):
            states.append((final, tuple(arcs)))
        return number

    # Words in order: a state is complete, and can be shared, once a later word leaves it.
    path: list[tuple[bool, list[tuple[int, int]]]] = [(False, [])]
    last = b""
    for word in [*sorted(words), None]:
        common = 0
        while word is not None and common < min(len(last), len(word)) and last[common] == word[common]:
            common += 1
        for depth in range(len(last), common, -1):
            final, arcs = path.pop()
            path[-1][1].append((last[depth - 1], state(final, arcs)))
        if word is not None:
            path += [(i == len(word) - 1, []) for i in range(common, len(word))]
            last = word
    root = state(*path[0])

    below: list[int] = []
    for final, arcs in states:  # children come before their parents
        below.append(final + sum(below[child] for _, child in arcs))
    arcs, targets, skips = [], [], []
    for number, (final, out) in enumerate(states):
        skip = int(final)
        for byte, child in out:
            arcs.append(number * 256 + byte)
            targets.append(child)
            skips.append(skip)
            skip += below[child]
    return {"arcs": np.array(arcs, np.int64), "targets": np.array(targets, np.int64), "skips": np.array(skips, np.int64),
            "ends": np.array([final for final, _ in states], np.int64), "root": np.array([root], np.int64),
            "ids": np.array([words[w] for w in sorted(words)], np.int64)}


def look_up(lexicon: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The id of each word, -1 for those that the automaton does not hold; all words take each step together."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(lengths) - lengths
    letters = np.frombuffer(b"".join(words) + b"\0", np.uint8)
    found = np.full(len(words), -1, np.int64)
    alive, states, places = np.arange(len(words)), np.full(len(words), lexicon["root"][0]), np.zeros(len(words), np.int64)
    step = 0
    while len(alive):
        done = lengths[alive] == step
        ended = done & (lexicon["ends"][states] == 1)
        found[alive[ended]] = lexicon["ids"][places[ended]]
        alive, states, places = alive[~done], states[~done], places[~done]
        keys = states * 256 + letters[starts[alive] + step]
        at = np.minimum(np.searchsorted(lexicon["arcs"], keys), len(lexicon["arcs"]) - 1)
        on = lexicon["arcs"][at] == keys
        alive, states, places = alive[on], lexicon["targets"][at[on]], places[on] + lexicon["skips"][at[on]]
        step += 1
    return found


class Vocabulary:
    """The merges, tokens and special tokens of a vocabulary file in JSON."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        letters, ids = byte_letters(), content["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.bytes = {i: t.encode() for t, i in self.special.items()}
        self.bytes |= {i: bytes(letters[c] for c in t) for t, i in ids.items() if i not in self.bytes}
        self.single = [ids[letter] for letter, _ in sorted(letters.items(), key=lambda x: x[1])]
        self.merges = {}
        for rank, merge in enumerate(content["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            self.merges[ids[a], ids[b]] = (rank + 1) << 32 | ids[a + b]

        order = sorted(self.merges)
        self.pairs = np.array([a << 32 | b for a, b in order] + [NO_MERGE], np.int64)
        self.joined = np.array([self.merges[pair] for pair in order] + [NO_MERGE], np.int64)

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merges of many pairs; NO_MERGE for those that the vocabulary does not join."""
        keys = np.where((left >= 0) & (right >= 0), left << 32 | right, -1)
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, self.joined[at], NO_MERGE)

    def merge(self, word: bytes) -> list[int]:
        """Join the pair of lowest rank, leftmost first, until the vocabulary joins no pair."""
        if len(word) > LONG_WORD:
            return self._merge_long(word)
        joined = self.merges.get
        ids = [self.single[b] for b in word]
        pairs = [joined(pair, NO_MERGE) for pair in zip(ids, ids[1:], strict=False)]
        while pairs and (best := min(pairs)) != NO_MERGE:
            i = pairs.index(best)
            ids[i:i + 2] = [best & ID_BITS]
            del pairs[i]
            if i:
                pairs[i - 1] = joined((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(pairs):
                pairs[i] = joined((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def _merge_long(self, word: bytes) -> list[int]:
        """The same with a heap of pairs, in time near to linear."""
        ids: list[int | None] = [self.single[b] for b in word]
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(m, i) for i, pair in enumerate(zip(ids, ids[1:], strict=False)) if (m := self.merges.get(pair))]
        heapq.heapify(heap)
        while heap:
            merge, i = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j == len(ids) or self.merges.get((ids[i], ids[j])) != merge:
                continue
            ids[i], ids[j], after[i] = merge & ID_BITS, None, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for left in (before[i], i):
                if left >= 0 and after[left] < len(ids) and (m := self.merges.get((ids[left], ids[after[left]]))):
                    heapq.heappush(heap, (m, left))
        return [i for i in ids if i is not None]

    def lexicon(self) -> bytes:
        """The compiled automaton of all words that merge into one token."""
        special = set(self.special.values())
        words = {w: i for i, w in self.bytes.items() if i not in special and self.merge(w) == [i]}
        file = io.BytesIO()
        for name, part in sorted(compile_words(words).items()):
            file.write(np.array([len(name), len(part)], np.int64).tobytes() + name.encode().ljust(8) + part.tobytes())
        return file.getvalue()


def mapped(lexicon: bytes) -> dict[str, np.ndarray]:
    """The automaton's arrays, mapped from a temporary file that has no name and ends with the process."""
    with tempfile.TemporaryFile() as file:
        file.write(lexicon)
        file.flush()
        data = np.memmap(file, np.int64, "r")
    parts, at = {}, 0
    while at < len(data):
        name = data[at + 2:at + 3].tobytes()[:data[at]].decode()
        parts[name] = data[at + 3:at + 3 + data[at + 1]]
        at += 3 + int(data[at + 1])
    return parts


def merge_together(vocabulary: Vocabulary, words: list[bytes]) -> list[bytes]:
    """The merged ids of many words, as bytes of 32-bit numbers: each step joins one pair in every word."""
    width = max(map(len, words), default=0) + 1
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.frombuffer(b"".join([w.ljust(width, b"\0") for w in words]), np.uint8).reshape(len(words), width)
    columns = np.arange(width)
    ids = np.where(columns < lengths[:, None], np.array(vocabulary.single)[letters], -1)
    pairs = np.concatenate([vocabulary.merged(ids[:, :-1], ids[:, 1:]), np.full((len(words), 1), NO_MERGE)], 1)
    out = ids.copy()
    rows = np.arange(len(words))
    while len(rows):
        at = pairs.argmin(1)
        line = np.arange(len(rows))
        best = pairs[line, at]
        going = best != NO_MERGE
        out[rows[~going]] = ids[~going]
        rows, ids, pairs, at, best = rows[going], ids[going], pairs[going], at[going], best[going]
        line = np.arange(len(rows))
        ids[line, at] = best & ID_BITS
        # What follows the joined pair moves one place to the left.
        ids[:, 1:-1] = np.where(columns[1:-1] > at[:, None], ids[:, 2:], ids[:, 1:-1])
        pairs[:, :-1] = np.where(columns[:-1] > at[:, None], pairs[:, 1:], pairs[:, :-1])
        pairs[line, at] = vocabulary.merged(ids[line, at], ids[line, at + 1])
        left = np.flatnonzero(at)
        pairs[left, at[left] - 1] = vocabulary.merged(ids[left, at[left] - 1], ids[left, at[left]])
    counts = (out >= 0).sum(1)
    flat, ends = out[out >= 0].astype(np.int32).tobytes(), np.cumsum(counts) * 4
    return [flat[a:b] for a, b in zip((ends - counts * 4).tolist(), ends.tolist(), strict=True)]


class Encoder:
    """Encodes texts, remembering the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary, lexicon: bytes) -> None:
        self.vocabulary, self.words = vocabulary, mapped(lexicon)
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}  # what was known when it last grew too large
        names = sorted(map(re.escape, vocabulary.special), key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(names)})") if names else None

    def _ids(self, pieces: list[str]) -> list[bytes]:
        """Ids of pieces of text, as bytes: words of the lexicon first, then merges for the others."""
        cut = [[w.encode() for w in WORDS.findall(piece)] for piece in pieces]
        words = list({w for found in cut for w in found})
        places = look_up(self.words, words)
        ids = dict(zip(words, places.astype(np.int32).view("V4").tolist(), strict=True))
        unseen = [w for w, i in zip(words, places.tolist(), strict=True) if i < 0]
        short = [w for w in unseen if len(w) <= SHORT_WORD]
        ids |= zip(short, merge_together(self.vocabulary, short), strict=True)
        ids |= {w: np.array(self.vocabulary.merge(w), np.int32).tobytes() for w in unseen if len(w) > SHORT_WORD}
        return [ids[found[0]] if len(found) == 1 else b"".join([ids[w] for w in found]) for found in cut]

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The token ids of every text. Special tokens in a text keep their own ids."""
        parts = [self.special.split(t or "") if self.special else [t or ""] for t in texts]
        pieces = [[PIECES.split(part) for part in text[::2]] for text in parts]
        if len(self.known) > REMEMBERED:
            self.known, self.before = {}, self.known
        # All pieces but the first of a part follow a space.
        new = set().union(*[set(part[1:]).difference(self.known) for text in pieces for part in text])
        self.known |= {piece: self.before[piece] for piece in new if piece in self.before}
        new = list(new.difference(self.known))
        self.known |= zip(new, self._ids([" " + piece for piece in new]), strict=True)
        first = iter(self._ids([part[0] for text in pieces for part in text]))
        ids = []
        for text, cut in zip(parts, pieces, strict=True):
            found = []
            for i, part in enumerate(cut):
                found += [next(first), *map(self.known.__getitem__, part[1:])]
                if 2 * i + 1 < len(text):
                    found.append(np.int32(self.vocabulary.special[text[2 * i + 1]]).tobytes())
            ids.append(np.frombuffer(b"".join(found), np.int32))
        return ids


def _few_at_once(batches: Iterator[pa.Array]) -> Iterator[list[str | None]]:
    """The texts of all batches in short lists, so that cutting long ones into words stays small."""
    for batch in batches:
        few, letters = [], 0
        for text in (row.as_py() for row in batch):
            if few and (len(few) == TEXTS_AT_ONCE or letters + len(text or "") > LETTERS_AT_ONCE):
                yield few
                few, letters = [], 0
            few.append(text)
            letters += len(text or "")
        if few:
            yield few


def encode_texts(spark: SparkSession, docs: DataFrame, vocabulary: str, text: str = "text",
                 output: str = "token_ids") -> DataFrame:
    """Add ``output``: the token ids of the whole text. Null and empty texts have none; every row stays.

    ``vocabulary`` is the path of a JSON file. Special tokens in a text keep their own ids.
    """
    loaded = Vocabulary(vocabulary)
    shared = spark.sparkContext.broadcast((loaded, loaded.lexicon()))  # of the vocabulary's size

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*shared.value)
        for texts in _few_at_once(batches):
            yield pa.array(encoder.encode(texts), pa.list_(pa.int32()))

    return docs.withColumn(output, encode(F.col(text)))


def _text_of(ids: np.ndarray, tokens: dict[int, bytes]) -> str:
    """The text of token ids; bytes that are no UTF-8 become U+FFFD."""
    return b"".join(map(tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


def round_trip(spark: SparkSession, docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "token_ids",
               output: str = "decoded") -> DataFrame:
    """Add the token ids of the whole text and the text decoded from them, as ``encode_texts`` and ``decode_ids`` do.

    One pass does both, so that a task holds the vocabulary once.
    """
    loaded = Vocabulary(vocabulary)
    shared = spark.sparkContext.broadcast((loaded, loaded.lexicon()))  # of the vocabulary's size

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(*shared.value)
        for texts in _few_at_once(batches):
            found = encoder.encode(texts)
            decoded = pa.array([_text_of(row, encoder.vocabulary.bytes) for row in found], pa.string())
            yield pa.StructArray.from_arrays([pa.array(found, pa.list_(pa.int32())), decoded], ["ids", "decoded"])

    kept = [F.col(f"`{name}`") for name in docs.columns if name not in (ids, output)]
    return (docs.select(*kept, both(F.col(text)).alias("_round_trip"))
            .select(*kept, F.col("_round_trip.ids").alias(ids), F.col("_round_trip.decoded").alias(output)))


def decode_ids(spark: SparkSession, docs: DataFrame, vocabulary: str, ids: str = "token_ids",
               output: str = "decoded") -> DataFrame:
    """Add ``output``: the text of the token ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
    shared = spark.sparkContext.broadcast(Vocabulary(vocabulary).bytes)  # of the vocabulary's size

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            for i in range(0, len(batch), TEXTS_AT_ONCE):
                yield pd.Series([_text_of(row, shared.value) if row is not None else ""
                                 for row in batch.iloc[i:i + TEXTS_AT_ONCE]], dtype=object)

    return docs.withColumn(output, decode(F.col(ids)))
