"""Packing against the best possible packing of few pieces, and against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from cupstats.llm.packing import default_vocabulary, fewest, pack_lengths, pack_texts


def optimum(pieces, room):
    """The fewest sequences, by trying every place of every piece."""
    pieces, best = sorted(pieces, reverse=True), len(pieces)

    def place(nth, free):
        nonlocal best
        if len(free) >= best:
            return
        if nth == len(pieces):
            best = len(free)
            return
        for at in {f: i for i, f in enumerate(free) if f >= pieces[nth]}.values():
            free[at] -= pieces[nth]
            place(nth + 1, free)
            free[at] += pieces[nth]
        place(nth + 1, [*free, room - pieces[nth]])

    place(0, [])
    return best


def test_as_few_sequences_as_possible():
    rng = random.Random(8)
    for _ in range(150):
        room = rng.choice([10, 30, 100])
        pieces = [rng.randint(1, room) if rng.random() < 0.4 else rng.randint(room // 5, room // 2)
                  for _ in range(rng.randint(0, 10))]
        counts = np.bincount(pieces, minlength=room + 1) if pieces else np.zeros(room + 1, int)
        patterns = pack_lengths(counts, room)
        placed = [size for number, sizes in patterns for size in sizes * number]
        assert sorted(placed) == sorted(pieces) and all(sum(sizes) <= room for _, sizes in patterns)
        least = optimum(pieces, room)
        assert sum(number for number, _ in patterns) == least >= fewest(counts, room)


def test_improves_on_best_fit():
    """Best fit puts 5 with 5 and needs a third sequence for the last piece."""
    counts = np.bincount([6, 5, 5, 4, 4, 3, 3], minlength=16)
    assert sum(n for n, _ in pack_lengths(counts, 15)) == optimum([6, 5, 5, 4, 4, 3, 3], 15) == 2


def test_every_piece_has_its_own_place(spark, texts_of):
    rng = random.Random(3)
    # Made-up texts: words of several alphabets, marks, special tokens, white space of all kinds.
    odd = [None, "", " \n\t", "don't I'LL it’s", "a\x1cb\x85c d\x00", "İstanbul ΟΔΟΣ é ﬁ 한국 😂😂", "x<|endoftext|>y <|a"]
    texts = odd + [" ".join(rng.choices(["Word", "naïve,", "x1y2", "ß.", "の"], k=rng.randint(1, 90))) for _ in range(60)]
    ids = [4] * 2 + [None] + list(range(5, 5 + len(texts) - 3))
    tokenizer = Tokenizer.from_file(default_vocabulary())
    room = 32
    pieces = []
    for doc_id, text in zip(ids, texts):
        tokens = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces += [(doc_id, i // room, i, len(tokens[i:i + room]), zlib.crc32(tokens[i:i + room].tobytes()))
                   for i in range(0, len(tokens), room)]
    rows = pack_texts(texts_of(*texts, ids=ids), room).collect()
    assert sorted(map(str, (tuple(r)[:5] for r in rows))) == sorted(map(str, pieces))
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= room
    assert len(sequences) <= -(-sum(p[3] for p in pieces) // room) + 1


def test_empty_table(texts_of):
    assert pack_texts(texts_of("a").where("false")).collect() == []
