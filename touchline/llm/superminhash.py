"""Word shingles and SuperMinHash signatures, worked out for many texts at once."""

from __future__ import annotations

import numpy as np
import xxhash

from touchline.llm.texts import offsets

WORDS = 5
# A prime number of slots: then each element's ranks are a random permutation that a
# multiplier and a shift describe, and any two slots get every pair of ranks equally often.
SLOTS = 127
ROWS = 4
BANDS = SLOTS // ROWS
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's five-word shingles, A-Z lower-cased.

    A text of one to four words has one shingle, the whole sequence; one without
    words has none.
    """
    words = [t.lower().split() for t in texts]
    starts = offsets([len(w) for w in words])
    codes = np.fromiter((xxhash.xxh3_64_intdigest(w) for ws in words for w in ws),
                        dtype=np.uint64, count=int(starts[-1]))
    rolled = np.zeros(max(0, len(codes) - WORDS + 1), dtype=np.uint64)
    for i in range(WORDS):
        rolled = mix(rolled + codes[i:i + len(rolled)])
    sets = []
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b - a >= WORDS:
            sets.append(np.unique(rolled[a:b - WORDS + 1]))
        else:
            short = np.full(min(1, b - a), b - a, dtype=np.uint64)
            for i in range(a, b):
                short = mix(short + codes[i:i + 1])
            sets.append(short)
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """SuperMinHash signature of each set, one row of 127 slots.

    Every element ranks all slots in a random order and offers each slot its rank plus
    a random fraction; a slot keeps the smallest offer. Offers are made rank by rank for
    all sets together, and a set is done once every slot holds an offer of a rank already
    made, as later ones are larger. Long sets so need only one or two of the 127 ranks.
    """
    table = np.full((len(sets), SLOTS), EMPTY, dtype=np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements = np.concatenate(sets) if sets else np.empty(0, np.uint64)
    step = (mix(elements + np.uint64(1)) % np.uint64(SLOTS - 1)).astype(np.int64) + 1
    at = (mix(elements + np.uint64(2)) % np.uint64(SLOTS)).astype(np.int64)
    for rank in range(SLOTS):
        offer = (mix(elements + np.uint64(3 + rank)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(table.ravel(), owner * SLOTS + at, offer)
        open_ = (table == EMPTY).any(axis=1)[owner]
        if not open_.any():
            break
        elements, step, owner = elements[open_], step[open_], owner[open_]
        at = (at[open_] + step) % SLOTS
    return table


def band_keys(table: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of four slots; equal bands have equal keys."""
    rows = table[:, :BANDS * ROWS].reshape(len(table), BANDS, ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(ROWS):
        keys = mix(keys + rows[:, :, i])
    return keys.view(np.int64)
