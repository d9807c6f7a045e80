"""Classical ciphers over code points.

Permutations are array expressions, put back in order with ``array_sort``.
Keyed shifts are numpy work on each text inside Arrow batches.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cairn.functions.text import code_points


LOWER = "abcdefghijklmnopqrstuvwxyz"
UPPER = LOWER.upper()


def caesar_alphabet(shift: int) -> tuple[str, str]:
    """Source and target alphabets of a letter shift, case kept."""
    k = shift % 26
    return LOWER + UPPER, LOWER[k:] + LOWER[:k] + UPPER[k:] + UPPER[:k]


def substitute(text: Column, shift: int) -> Column:
    src, dst = caesar_alphabet(shift)
    return F.translate(text, src, dst)


def vigenere(text: Column, key: str, decrypt: bool = False) -> Column:
    """Shift ASCII letters by the key letter (a = 0); the key advances on letters only."""
    steps = np.array([ord(c) - ord("a") for c in key.lower()]) * (-1 if decrypt else 1)

    @F.arrow_udf("string")
    def shift(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            if t:
                codes = np.frombuffer(t.encode("utf-32-le"), "<u4").astype(np.int64)
                at = np.flatnonzero(is_letter(codes))
                first = np.where(codes[at] >= ord("a"), ord("a"), ord("A"))
                codes[at] = (codes[at] - first + np.resize(steps, len(at))) % 26 + first
                t = codes.astype("<u4").tobytes().decode("utf-32-le")
            out.append(t)
        return pa.array(out, pa.string())

    return shift(text)


def is_letter(codes: np.ndarray) -> np.ndarray:
    """True for the code points of ASCII letters."""
    small = codes | 32
    return (small >= ord("a")) & (small <= ord("z"))


PRINTABLE = "".join(map(chr, range(32, 127)))
#: Small and capital letters in turn, the alphabet of :func:`paired_shift`.
PAIRED_LETTERS = "".join(c + c.upper() for c in LOWER)


def exchange(text: Column, turn: int, decrypt: bool = False) -> Column:
    """Replace each printable ASCII character by the one ``turn`` places on; others stay."""
    turned = PRINTABLE[turn:] + PRINTABLE[:turn]
    return F.translate(text, turned, PRINTABLE) if decrypt else F.translate(text, PRINTABLE, turned)


def paired_shift(text: Column, key: str, decrypt: bool = False) -> Column:
    """Shift letters along aAbB..zZ by the key's letters (a = 0); the key advances on letters only."""
    places = np.full(128, -1)
    places[[ord(c) for c in PAIRED_LETTERS]] = np.arange(len(PAIRED_LETTERS))
    letters = np.array([ord(c) for c in PAIRED_LETTERS], "<u4")
    steps = places[[ord(c) for c in key]] * (-1 if decrypt else 1)

    @F.arrow_udf("string")
    def shift(texts: pa.Array) -> pa.Array:
        out = []
        for t in texts.to_pylist():
            if t:
                codes = np.frombuffer(t.encode("utf-32-le"), "<u4").copy()
                place = np.where(codes < 128, places[np.minimum(codes, 127)], -1)
                at = np.flatnonzero(place >= 0)
                codes[at] = letters[(place[at] + np.resize(steps, len(at))) % len(letters)]
                t = codes.tobytes().decode("utf-32-le")
            out.append(t)
        return pa.array(out, pa.string())

    return shift(text)


def _rail(i: Column, rails: int) -> Column:
    if rails <= 1:
        return F.lit(0)
    cycle = 2 * (rails - 1)
    m = F.pmod(i, F.lit(cycle))
    return F.when(m < rails, m).otherwise(F.lit(cycle) - m)


def rail_fence_encode(text: Column, rails: int) -> Column:
    """Write the text in a zigzag over ``rails`` rails and read it rail by rail."""
    chars = code_points(text)
    order = F.array_sort(
        F.transform(chars, lambda ch, i: F.struct(_rail(i, rails).alias("r"), i.alias("i"), ch.alias("ch")))
    )
    return F.when(F.size(chars) > 0, F.array_join(F.transform(order, lambda x: x["ch"]), "")).otherwise(text)


def rail_fence_decode(cipher: Column, rails: int) -> Column:
    """Invert :func:`rail_fence_encode`: the j-th cipher character goes to the j-th zigzag slot."""
    chars = code_points(cipher)
    slots = F.array_sort(F.transform(chars, lambda ch, i: F.struct(_rail(i, rails).alias("r"), i.alias("i"))))
    placed = F.zip_with(slots, chars, lambda s, ch: F.struct(s["i"].alias("i"), ch.alias("ch")))
    ordered = F.array_sort(placed)
    return F.when(F.size(chars) > 0, F.array_join(F.transform(ordered, lambda x: x["ch"]), "")).otherwise(cipher)
