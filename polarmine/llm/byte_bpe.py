"""Byte-level BPE as a lazily determinised finite-state transducer.

BPE encodes a text with the one token sequence in which every neighbouring
pair is *stable*: merging the pair's joined bytes gives the pair again.  So the
last token of any prefix follows from the last tokens of shorter prefixes.  The
transducer reads bytes, keeps only the bytes whose tokens may still change, and
emits a token as soon as every continuation agrees on it.  A state is that
pending tail with the token before it.  States and arcs are made when a text
first needs them and are forgotten together once there are too many.
"""

from __future__ import annotations

import base64
import codecs
import hashlib
import re
from collections.abc import Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from polarmine.llm.stretches import spread
from polarmine.llm.tables import loaded, map_batches, tokenizer_file
from polarmine.llm.word_cache import WordIds

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# The published split pattern of the vocabulary, with white space written out.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# White space beyond ASCII before ASCII white space or the end of a text.
WIDE_END = re.compile(r"[^\S\t-\r ](?=[\t-\r ]|\Z)")

MAX_STATES = 300_000


class Transducer:
    """Encodes single matches of the split pattern by the merge ranks.

    A state is a number, a multiple of 256, so that adding a byte to it gives
    the key of an arc.  Its entry in ``about`` holds the token before the pending
    bytes, these bytes, and for later steps: ``last[i]``, the token that ends
    the encoding of the first ``i`` pending bytes; ``paths[i]``, with a bit for
    each token boundary on the way there; and where a token that is still
    incomplete may begin.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.names = {rank: token for token, rank in ranks.items()}
        self.openings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.max_states = max_states
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.pairs: dict[tuple[int | None, int], bool] = {}
        self.reset()

    def reset(self) -> None:
        self.about: list[tuple] = [(None, b"", (None,), (0,), (0,))]
        self.states: dict[tuple[int | None, bytes], int] = {(None, b""): 0}
        self.arcs: dict[int, tuple[int, tuple[int, ...]]] = {}
        self.shapes: dict[tuple, tuple] = {}

    def undo(self, token: int) -> tuple[int, int] | None:
        """The two tokens whose merge made ``token``; None for a single byte."""
        if token not in self.halves:
            name = self.names[token]
            parts = [name[i:i + 1] for i in range(len(name))]
            while len(parts) > 2:
                _, at = min((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            known = len(parts) == 2 and all(part in self.ranks for part in parts)
            self.halves[token] = (self.ranks[parts[0]], self.ranks[parts[1]]) if known else None
        return self.halves[token]

    def stable(self, left: int, right: int) -> bool:
        """Whether BPE keeps the two tokens apart.

        Their merges are undone from the newest to the oldest.  If the pieces
        that touch at the boundary could have merged before one of them grew,
        BPE would have joined them.  Of equal merges the left one comes first.
        """
        newest = 1 << 60
        while True:
            if self.ranks.get(self.names[left] + self.names[right], newest) < newest:
                return False
            if left > right and self.undo(left):
                newest, left = left, self.undo(left)[1]
            elif self.undo(right):
                newest, right = right + 1, self.undo(right)[0]
            elif self.undo(left):
                newest, left = left, self.undo(left)[1]
            else:
                return True

    def fits(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can follow ``before``, or begin a text if that is None."""
        known = self.pairs.get((before, token))
        if known is None:
            if len(self.pairs) > 2 * self.max_states:
                self.pairs.clear()
            whole = len(self.names[token]) == 1 or self.undo(token) is not None
            known = whole and (before is None or self.stable(before, token))
            self.pairs[before, token] = known
        return known

    def arc(self, state: int, byte: int) -> tuple[int, tuple[int, ...]]:
        """Determinise the step from ``state`` over ``byte``: the next state and the settled tokens."""
        before, pending, last, paths, open_ = self.about[state >> 8]
        data = pending + bytes((byte,))
        end, token, still_open = len(data), None, []
        for at in open_:
            piece = data[at:]
            if token is None:
                token = self.ranks.get(piece)
                if token is not None and not self.fits(last[at] if at else before, token):
                    token = None
                begin = at
            if piece in self.openings:
                still_open.append(at)
        last = (*last, token)
        paths = (*paths, paths[begin] | 1 << end)
        shared = paths[end]
        for at in still_open:
            shared &= paths[at]
        cut = max(shared.bit_length() - 1, 0)
        emitted = self.walk(last, cut)
        if emitted:
            before = emitted[-1]
        target = self.states.get((before, data[cut:]))
        if target is None:
            target = self.states[before, data[cut:]] = len(self.about) << 8
            shape = tuple(path >> cut for path in paths[cut:]), tuple(at - cut for at in (*still_open, end))
            self.about.append((before, data[cut:], last[cut:], *self.shapes.setdefault(shape, shape)))
        step = self.arcs[state + byte] = target, emitted
        return step

    def walk(self, last: tuple, end: int) -> tuple[int, ...]:
        """The tokens that encode the first ``end`` pending bytes."""
        tokens = []
        while end:
            tokens.append(last[end])
            end -= len(self.names[last[end]])
        return tuple(tokens[::-1])

    def encode(self, data: bytes) -> tuple[int, ...]:
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        if len(self.about) > self.max_states:
            self.reset()
        known, state, out = self.arcs.get, 0, []
        for byte in data:
            state, emitted = known(state + byte) or self.arc(state, byte)
            if emitted:
                out += emitted
        _, pending, last, _, _ = self.about[state >> 8]
        return (*out, *self.walk(last, len(pending)))


class ByteBpe:
    """Encodes and decodes whole texts."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        names = self.transducer.names
        ids = range(max(names, default=-1) + 1)
        self.bytes_of = pa.array([names.get(i, b"") for i in ids], pa.binary())
        self.decimals = pa.array([b"%d " % i for i in ids], pa.binary())
        self.split = regex.compile(SPLIT).findall
        self.words = WordIds(self.encode_words)
        self.stretches = WordIds(self.encode_stretches)

    def encode_words(self, words: list[str]) -> list[bytes]:
        encode = self.transducer.encode
        return [np.array(encode(word.encode()), np.uint32).tobytes() for word in words]

    def encode_stretches(self, stretches: list[str]) -> list[bytes]:
        split = list(map(self.split, stretches))
        ids = iter(self.words([word for words in split for word in words]))
        return [b"".join(islice(ids, len(words))) for words in split]

    def encode(self, text: str) -> list[int]:
        return np.frombuffer(self.encode_stretches([text])[0], np.uint32).tolist()

    def encode_batch(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Encode whole texts, each distinct stretch once.

        The split pattern can match across the end of a stretch only after white
        space beyond ASCII; texts with such a stretch are encoded by themselves.
        """
        wide = False

        def ids_of(stretches: list[str]) -> list[bytes]:
            nonlocal wide
            wide = wide or any(not s.isascii() and s[-1].isspace() for s in stretches)
            return self.stretches(stretches)

        for text, ids in zip(texts, spread(texts, ids_of)):
            if wide and WIDE_END.search(text.as_py() or ""):
                yield np.array(self.encode(text.as_py()), np.uint32)
            else:
                yield ids

    def decode(self, ids: np.ndarray, block: int = 65536) -> Iterator[str]:
        """Decode a stream of ids; a character cut between blocks waits for its last byte."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        for low in range(0, len(ids), block):
            yield decoder.decode(joined(self.bytes_of, ids[low:low + block]))
        yield decoder.decode(b"", final=True)


def joined(pool: pa.BinaryArray, ids: np.ndarray) -> memoryview:
    """The values that ``pool`` has for the ids, one after the other."""
    found = pool.take(pa.array(ids))
    end = np.frombuffer(found.buffers()[1], np.int32)[len(ids)]
    return memoryview(found.buffers()[2] or b"")[:end]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def load(path: str) -> ByteBpe:
    return ByteBpe(read_ranks(path))


def _roundtrips(path: str):
    bpe = loaded(load, path)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, id_digests, text_digests = [], [], []
        for ids in bpe.encode_batch(batch.column("text")):
            counts.append(len(ids))
            id_digests.append(hashlib.sha256(joined(bpe.decimals, ids)[:-1]).hexdigest())
            decoded = hashlib.sha256()
            for part in bpe.decode(ids):
                decoded.update(part.encode())
            text_digests.append(decoded.hexdigest())
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(id_digests), pa.array(text_digests)],
            ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return convert


def roundtrip_digests(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Encode each whole text, decode the ids again and return digests of both.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  A null
    text counts as empty and has no tokens.  Every row gives one row.
    """
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    return map_batches(docs.select("doc_id", "text"), partial(_roundtrips, path),
                       "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _token_ids(path: str):
    bpe = loaded(load, path)

    def convert(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = list(bpe.encode_batch(batch.column("text")))
        return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.list_(pa.int32()))],
                                          ["doc_id", "ids"])

    return convert


def encode_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id`` and the token ids of each whole text; a null text has none."""
    path = vocabulary or tokenizer_file("byte_bpe_50k.tiktoken")
    return map_batches(docs.select("doc_id", "text"), partial(_token_ids, path), "doc_id long, ids array<int>")
