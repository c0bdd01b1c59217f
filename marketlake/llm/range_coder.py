"""Compression of token ids by context mixing and a range coder.

Ids are cut into blocks that start with an empty model, so each block needs only
the table of frequencies at the start of the data, and is checked by its CRC. Two
predictions, from the last two ids and from the last one, are mixed by how well
guesses of the same confidence did before; an id that neither predicts is coded by
its frequency among such ids. NumPy codes many blocks side by side, one id of each
at a time. All models use whole numbers, so every machine decodes alike.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

BLOCK_IDS = 2048
_HEADER = struct.Struct("<4sIII")  # mark, ids, ids in the table, bytes of the packed table
_MARK = b"IDB2"
_SLOTS = 2048
#: Intervals lie on a scale of 2**28. Unpredicted ids share at least 2**20 of it, one for each step of their table.
_SCALE, _TABLE = 28, 20
_U = np.uint64
_WORD, _LOW = _U(32), _U((1 << 32) - 1)


class _Model:
    """Adaptive predictions for a number of blocks."""

    def __init__(self, blocks: int):
        #: By context, block and slot: the guess times 4, plus a confidence of 0 to 3.
        self.guess = np.zeros(2 * blocks * _SLOTS, np.int32)
        #: By guess, block and both confidences: how often the guess is right, of 2**16.
        self.right = np.full(2 * blocks * 16, 1 << 14, np.int32)
        self.first = np.arange(2 * blocks).reshape(2, blocks)
        self.last = np.zeros(blocks, np.int64)
        self.slots = self.first * _SLOTS

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Both guesses for the next id of the first n blocks, and the sizes of their intervals."""
        self.at = self.slots[:, :n]
        self.held = self.guess[self.at]
        sure = self.held & 3
        self.state = self.first[:, :n] * 16 + (sure[0] * 4 + sure[1])
        self.odds = self.right[self.state]
        return self.held >> 2, self.odds * 4064 + (1 << 15)

    def learn(self, ids: np.ndarray, same: np.ndarray, hit: np.ndarray) -> None:
        """Takes in the next ids: which guesses are the same, and which one was used."""
        held, n = self.held, len(ids)
        self.guess[self.at] = np.where(same, np.minimum(held + 1, held | 3), np.where(held & 3, held - 1, ids << 2))
        self.right[self.state] = self.odds + ((hit * 65536 - self.odds) >> 5)
        mixed = ids * 40503
        self.slots[0, :n] = self.first[0, :n] * _SLOTS + ((mixed + self.last[:n] * 30011 >> 3) & _SLOTS - 1)
        self.slots[1, :n] = self.first[1, :n] * _SLOTS + ((mixed >> 4) & _SLOTS - 1)
        self.last[:n] = ids


def _hits(guesses: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which guesses equal the ids, and the first of them for each id."""
    same = guesses == ids
    hit = same.copy()
    hit[1] &= ~same[0]
    return same, hit


def _table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ids, and shares of 2**20 that follow their frequency."""
    found, counts = np.unique(ids, return_counts=True)
    if not len(found):
        return np.zeros(1, np.int64), np.array([1 << _TABLE])
    shares = 1 + counts * ((1 << _TABLE) - len(found)) // len(ids)
    shares[shares.argmax()] += (1 << _TABLE) - shares.sum()
    return found, shares


def _rounds(sizes: np.ndarray) -> list[int]:
    """How many blocks have an id at each place; only the last block may be shorter."""
    return [len(sizes)] * int(sizes[-1]) + [len(sizes) - 1] * int(sizes[0] - sizes[-1])


def _write(starts: np.ndarray, widths: np.ndarray, rounds: list[int]) -> list[bytes]:
    """Range-codes the intervals of each block (places x blocks)."""
    blocks = starts.shape[1]
    row = len(rounds) + 3
    words = np.zeros(blocks * row, np.uint64)
    begin = np.arange(blocks) * row
    at, low, size = begin.copy(), np.zeros(blocks, np.uint64), np.full(blocks, (1 << 64) - 1, np.uint64)
    for place, n in enumerate(rounds):
        step = size[:n] >> _U(_SCALE)
        add = step * starts[place, :n]
        low[:n] += add
        carry = np.flatnonzero(low[:n] < add)
        words[at[carry] - 1] += _U(1)
        size[:n] = step * widths[place, :n]
        short = np.flatnonzero(size[:n] <= _LOW)
        words[at[short]] = low[short] >> _WORD
        at[short] += 1
        low[short] <<= _WORD
        size[short] <<= _WORD
    for part in (low >> _WORD, low & _LOW):
        words[at] = part
        at += 1
    while (over := np.flatnonzero(words > _LOW)).size:  # carries that run through several words
        words[over] &= _LOW
        words[over - 1] += _U(1)
    return [words[a:b].astype("<u4").tobytes() for a, b in zip(begin, at)]


def pack(ids: np.ndarray) -> bytes:
    """A row of ids below 2**16 as a table and blocks."""
    ids = np.asarray(ids, np.int64)
    if not len(ids):
        return b""
    sizes = np.full(-(-len(ids) // BLOCK_IDS), min(BLOCK_IDS, len(ids)))
    sizes[-1] = len(ids) - (len(sizes) - 1) * BLOCK_IDS
    rounds = _rounds(sizes)
    places = np.zeros((len(sizes), len(rounds)), np.int32)
    places.ravel()[:len(ids)] = ids
    places = np.ascontiguousarray(places.T)
    starts, widths = np.zeros(places.shape, np.uint32), np.zeros(places.shape, np.uint32)
    new = np.zeros(places.shape, bool)
    model = _Model(len(sizes))
    for place, n in enumerate(rounds):
        now = places[place, :n].astype(np.int64)
        guesses, wide = model.predict(n)
        same, hit = _hits(guesses, now)
        new[place, :n] = ~(hit[0] | hit[1])
        starts[place, :n] = np.where(hit[0], 0, np.where(hit[1], wide[0], wide[0] + wide[1]))
        widths[place, :n] = np.where(hit[0], wide[0], wide[1])
        model.learn(now, same, hit)
    found, shares = _table(places[new])
    ends = np.zeros(1 << 16, np.int64)
    ends[found] = shares.cumsum()
    share = np.zeros(1 << 16, np.int64)
    share[found] = shares
    first, left = starts[new].astype(np.int64), ends[places[new]]
    room = (1 << _SCALE) - first
    begin = room * (left - share[places[new]]) >> _TABLE
    starts[new], widths[new] = first + begin, (room * left >> _TABLE) - begin
    table = zlib.compress(np.diff(found, prepend=0).astype("<u2").tobytes() + shares.astype("<u4").tobytes())
    blocks = _write(starts, widths, rounds)
    checks = [zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS].astype("<u4").tobytes()) for k in range(len(blocks))]
    heads = np.array([[len(block) // 4 for block in blocks], checks], "<u4").tobytes()
    return b"".join([_HEADER.pack(_MARK, len(ids), len(found), len(table)), table, heads, *blocks])


def _parts(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sizes of the blocks, their CRCs and words (one row each), and the table."""
    mark, n, different, packed = _HEADER.unpack_from(data)
    if mark != _MARK or not n:
        raise ValueError("not a row of ids")
    at = _HEADER.size + packed
    table = zlib.decompress(data[_HEADER.size:at])
    found = np.frombuffer(table, "<u2", different).astype(np.int64).cumsum()
    shares = np.frombuffer(table, "<u4", different, 2 * different).astype(np.int64)
    sizes = np.full(-(-n // BLOCK_IDS), min(BLOCK_IDS, n))
    sizes[-1] = n - (len(sizes) - 1) * BLOCK_IDS
    lengths, checks = np.frombuffer(data, "<u4", 2 * len(sizes), at).reshape(2, -1).astype(np.int64)
    ends = lengths.cumsum()
    rest = np.frombuffer(data, "<u4", ends[-1], at + 8 * len(sizes))
    words = np.zeros((len(sizes), lengths.max() + 2), np.uint64)
    for row, length, end in zip(words, lengths, ends):
        row[:length] = rest[end - length:end]
    if shares.sum() != 1 << _TABLE:
        raise ValueError("the table of a row of ids is damaged")
    return sizes, checks, words, found, shares


def unpack(data: bytes) -> np.ndarray:
    """The ids of a packed row. Raises ValueError where it is damaged."""
    if not data:
        return np.empty(0, np.int64)
    try:
        sizes, checks, words, found, shares = _parts(data)
    except (struct.error, zlib.error) as error:
        raise ValueError("a row of ids is damaged") from error
    # The place in found of every step of the table, and where the steps of each place begin.
    steps, ends = np.repeat(np.arange(len(found), dtype=np.uint16), shares), shares.cumsum()
    rounds, model = _rounds(sizes), _Model(len(sizes))
    places = np.zeros((len(rounds), len(sizes)), np.int32)
    row, words = words.shape[1], words.ravel()
    at = np.arange(len(sizes)) * row + 2
    code, size = words[at - 2] << _WORD | words[at - 1], np.full(len(sizes), (1 << 64) - 1, np.uint64)
    last = len(words) - 1
    for place, n in enumerate(rounds):
        guesses, wide = model.predict(n)
        step = size[:n] >> _U(_SCALE)
        value = np.minimum(code[:n] // step, _U((1 << _SCALE) - 1)).astype(np.int64)
        first = (wide[0] + wide[1]).astype(np.int64)
        now = np.where(value < wide[0], guesses[0], guesses[1]).astype(np.int64)
        start, width = np.where(value < wide[0], 0, wide[0]).astype(np.int64), np.where(value < wide[0], wide[0], wide[1]).astype(np.int64)
        new = np.flatnonzero(value >= first)
        room = (1 << _SCALE) - first[new]
        k = steps[((value[new] - first[new] + 1 << _TABLE) - 1) // room]
        begin = room * (ends[k] - shares[k]) >> _TABLE
        now[new], start[new], width[new] = found[k], first[new] + begin, (room * ends[k] >> _TABLE) - begin
        code[:n] -= step * start.astype(np.uint64)
        size[:n] = step * width.astype(np.uint64)
        short = np.flatnonzero(size[:n] <= _LOW)
        code[short] = code[short] << _WORD | words[np.minimum(at[short], last)]
        at[short] += 1
        size[short] <<= _WORD
        places[place, :n] = now
        same, hit = _hits(guesses, now)
        model.learn(now, same, hit)
    ids = places.T.ravel()[:sizes.sum()].astype(np.int64)
    for k, check in enumerate(checks):
        if zlib.crc32(ids[k * BLOCK_IDS:(k + 1) * BLOCK_IDS].astype("<u4").tobytes()) != check:
            raise ValueError("a block of ids fails its checksum")
    return ids
