"""Byte-pair encoding and decoding with exact vocabulary ids.

The encoding of a word is found by dynamic programming over its prefixes.  In
a byte-pair encoding every prefix has exactly one encoding, so it is enough to
store each prefix's last token: it is the vocabulary token ending there that
is compatible with the last token of the prefix before it.  A suffix automaton
of the vocabulary lists the tokens ending at each byte, and back-pointers
spell out the ids.  Merge order is never replayed.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cupstats.llm.words import slices, text_bytes

# The split pattern of byte-level vocabularies of this family.
PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")

# Encoded words, and tested pairs of tokens, kept per Python worker.  A store is
# emptied when full, so memory stays bounded; results do not depend on it.
REMEMBERED = 150_000

# Results go back to Spark for about this many bytes of text at a time.
OUTPUT_BYTES = 1 << 22


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


def pack(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class VocabularyAutomaton:
    """Suffix automaton of all tokens: lists the tokens that end at each byte of a word.

    Tokens are added one after another, each from the root, so a state stands
    for a set of substrings of tokens.  ``tokens[state]`` lists ``(length, id)``
    of every token that ends there, its own and those along its suffix links.
    """

    def __init__(self, tokens: dict[bytes, int]):
        moves: list[dict[int, int]] = [{}]
        length, link = [0], [-1]

        def clone(p: int, q: int, c: int) -> int:
            copy = len(moves)
            moves.append(dict(moves[q]))
            length.append(length[p] + 1)
            link.append(link[q])
            link[q] = copy
            while p >= 0 and moves[p].get(c) == q:
                moves[p][c] = copy
                p = link[p]
            return copy

        for token in tokens:
            last = 0
            for c in token:
                q = moves[last].get(c)
                if q is not None:
                    last = q if length[q] == length[last] + 1 else clone(last, q, c)
                    continue
                new, p = len(moves), last
                moves.append({})
                length.append(length[last] + 1)
                link.append(0)
                while p >= 0 and c not in moves[p]:
                    moves[p][c] = new
                    p = link[p]
                if p >= 0:
                    q = moves[p][c]
                    link[new] = q if length[q] == length[p] + 1 else clone(p, q, c)
                last = new
        self.moves, self.length, self.link = moves, length, link
        ends: dict[int, list[tuple[int, int]]] = {}
        for token, number in tokens.items():
            state = 0
            for c in token:
                state = moves[state][c]
            ends.setdefault(state, []).append((len(token), number))
        # All tokens that end where a state's longest string ends, longest first.
        self.tokens: list[tuple[tuple[int, int], ...]] = [()] * len(moves)
        for state in sorted(range(1, len(moves)), key=length.__getitem__):
            own = tuple(sorted(ends.get(state, ()), reverse=True))
            self.tokens[state] = own + self.tokens[link[state]]


class Encoder:
    """Ids of whole texts under one vocabulary file, and texts back from ids."""

    def __init__(self, content: str):
        file = json.loads(content)
        letters, vocabulary = byte_letters(), file["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ids = {bytes(letters[c] for c in word): number for word, number in vocabulary.items()
               if word not in self.special}
        self.token = {number: word for word, number in ids.items()}
        self.token |= {number: word.encode() for word, number in self.special.items()}
        self.merged: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.rank = {number: -1 for number in ids.values()}
        for rank, merge in enumerate(file["model"]["merges"]):
            left, right = (ids[bytes(letters[c] for c in side)]
                           for side in (merge.split(" ") if isinstance(merge, str) else merge))
            whole = ids[self.token[left] + self.token[right]]
            self.merged[left, right] = whole
            self.parts[whole], self.rank[whole] = (left, right), rank
        self.ids = ids
        self.splitter = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") \
            if self.special else None
        self.words: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}  # without the space that opens the word
        self.pairs: dict[tuple[int, int], bool] = {}

    @cached_property
    def automaton(self) -> VocabularyAutomaton:
        return VocabularyAutomaton(self.ids)

    def compatible(self, left: int, right: int) -> bool:
        """Whether encoding the two tokens' joined text gives exactly these two tokens.

        It does unless some merge across the boundary comes before the merges
        that built the tokens on both sides.  Undoing those merges from the
        latest back exposes each pair of pieces that ever met at the boundary.
        """
        rank, limit, undone_left = self.rank, float("inf"), False
        while True:
            joined = self.merged.get((left, right))
            if joined is not None:
                # The pair met until the merge at `limit`.  Equal merges happen
                # from left to right, so a tie is lost by the one further right.
                at = rank[joined]
                if at < limit or at == limit and not undone_left:
                    return False
            if rank[left] < 0 and rank[right] < 0:
                return True
            undone_left = rank[left] > rank[right]
            if undone_left:
                limit, left = rank[left], self.parts[left][1]
            else:
                limit, right = rank[right], self.parts[right][0]

    def encode_words(self, words: set[str]) -> dict[str, bytes]:
        """Packed ids of each word.

        The words are taken in sorted order, and each goes on from the prefixes
        it shares with the one before it.
        """
        automaton, pairs, token = self.automaton, self.pairs, self.token
        moves, link, length, tokens = automaton.moves, automaton.link, automaton.length, automaton.tokens
        out, before = {}, b""
        last, states, matches = [-1], [0], [0]  # by length of the prefix
        for text in sorted(words):
            word = text.encode()
            same = 0
            for x, y in zip(word, before):
                if x != y:
                    break
                same += 1
            before = word
            del last[same + 1:], states[same + 1:], matches[same + 1:]
            state, matched = states[same], matches[same]
            for end in range(same + 1, len(word) + 1):
                byte = word[end - 1]
                following = moves[state].get(byte)
                while following is None:  # ends at the root, as every byte is a token
                    state = link[state]
                    matched = length[state]
                    following = moves[state].get(byte)
                state, matched = following, matched + 1
                for size, number in tokens[state]:
                    if size > matched:
                        continue
                    if size == end:
                        break
                    pair = last[end - size], number
                    fits = pairs.get(pair)
                    if fits is None:
                        fits = pairs[pair] = self.compatible(*pair)
                    if fits:
                        break
                last.append(number)
                states.append(state)
                matches.append(matched)
            ids, end = [], len(word)
            while end:
                ids.append(last[end])
                end -= len(token[last[end]])
            out[text] = pack(ids[::-1])
        return out

    def _plain(self, texts: list[str]) -> list[bytes]:
        """Packed ids of texts without special tokens."""
        for known in (self.words, self.spaced, self.pairs):
            if len(known) > REMEMBERED:
                known.clear()
        openings, followers = [], []
        for text in texts:
            first, *rest = text.split(" ")
            if "" in rest:
                # Runs of spaces belong together, so such a text is split as a whole.
                openings.append(PATTERN.findall(text))
                followers.append([])
            else:
                # A single space opens the next word, so each piece stands alone.
                openings.append(PATTERN.findall(first))
                followers.append(rest)
        new = {piece: PATTERN.findall(" " + piece)
               for piece in set().union(*followers).difference(self.spaced)}
        unknown = set().union(*openings, *new.values()).difference(self.words)
        self.words |= self.encode_words(unknown)
        word, spaced = self.words.__getitem__, self.spaced.__getitem__
        for piece, parts in new.items():
            self.spaced[piece] = b"".join(map(word, parts))
        return [b"".join([*map(word, opening), *map(spaced, rest)])
                for opening, rest in zip(openings, followers)]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts, as little-endian unsigned 32-bit integers."""
        parts = [self.splitter.split(text) if self.splitter else [text] for text in texts]
        plain = iter(self._plain([p for split in parts for p in split if p not in self.special]))
        return [b"".join([pack([self.special[p]]) if p in self.special else next(plain) for p in split])
                for split in parts]

    def decode(self, ids: bytes) -> str:
        """The text of ids; bytes that are not valid UTF-8 become U+FFFD."""
        words = map(self.token.__getitem__, np.frombuffer(ids, "<u4").tolist())
        return b"".join(words).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder_of(content: str) -> Encoder:
    """One encoder per Python worker, kept between tasks."""
    return Encoder(content)


def default_vocabulary() -> str:
    """``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode_texts(documents: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` of every whole text.

    ``vocabulary`` is the path of a byte-level vocabulary file, read once where
    the job is started.  ``ids`` packs the token ids as little-endian unsigned
    32-bit integers; special tokens written out in a text get their own id.
    ``decoded`` is the text spelled by the ids, special tokens included.  A
    null text counts as empty and gives no ids.  Repeated rows are encoded one
    by one; other columns are ignored.
    """
    with open(vocabulary or default_vocabulary(), encoding="utf-8") as file:
        content = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(content)
        for batch in batches:
            offsets, _ = text_bytes(batch.column("text"))
            for first, last in slices(offsets, OUTPUT_BYTES):
                part = batch.slice(first, last - first)
                ids = encoder.encode(part.column("text").fill_null("").to_pylist())
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": pa.array(ids, pa.binary()),
                                       "decoded": pa.array(map(encoder.decode, ids), pa.string())})

    return documents.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary, decoded string")
