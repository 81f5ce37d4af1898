"""Bit vectors stored as arrays of 0/1 values, most significant bit first."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rotate_left(bits: Column, d: int | Column, width: int) -> Column:
    """rotated[i] = bits[(i + d) mod width]; a negative ``d`` rotates right."""
    shift = d if isinstance(d, Column) else F.lit(d)
    return F.transform(F.sequence(F.lit(0), F.lit(width - 1)),
                       lambda i: F.element_at(bits, F.pmod(i + shift, F.lit(width)) + 1))


def hamming(a: Column, b: Column) -> Column:
    """Number of positions where two bit arrays differ."""
    return F.aggregate(F.arrays_zip(a.alias("x"), b.alias("y")), F.lit(0),
                       lambda acc, p: acc + F.when(p["x"] != p["y"], 1).otherwise(0))


def pack_limbs(bits: Column, width: int = 96, limb: int = 48) -> tuple[Column, Column]:
    """A 0/1 array of ``width`` (2 x ``limb``) values as two non-negative BIGINTs, first bit highest.

    Built from casts, string functions and ``conv`` only, so it stays in
    generated code (no per-element lambda).
    """
    text = F.array_join(bits.cast("array<string>"), "")
    hi = F.conv(F.substring(text, 1, limb), 2, 10).cast("bigint")
    lo = F.conv(F.substring(text, limb + 1, width - limb), 2, 10).cast("bigint")
    return hi, lo


def limb_bit(hi: Column, lo: Column, pos: int, limb: int = 48) -> Column:
    """The bit at ``pos`` (0 = first) of a pair of limbs, as 0 or 1."""
    word, k = (hi, pos) if pos < limb else (lo, pos - limb)
    return F.shiftright(word, limb - 1 - k).bitwiseAND(F.lit(1))


def unpack_limbs(hi: Column, lo: Column, width: int = 96, limb: int = 48) -> Column:
    """The 0/1 array of ``width`` values held in two limbs."""
    return F.array(*[limb_bit(hi, lo, p, limb).cast("tinyint") for p in range(width)])
