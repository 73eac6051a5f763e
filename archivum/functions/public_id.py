"""Stable 22-character public ids of catalog components, computed in the JVM.

The id is the RFC 4122 version-5 UUID of the component URI (UTF-8) in the DNS namespace, read as a
128-bit unsigned number and written in base 57, most significant digit first, left-padded with the zero
digit to 22 characters. 128 bits do not fit a decimal(38), so the number is held as four 32-bit limbs and
divided by 57 once per output digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 name-space id for domain names, as hex.
DNS_NAMESPACE_HEX = "6ba7b8109dad11d180b400c04fd430c8"
# Base-57 digits, zero first (the alphabet that leaves out look-alike characters).
ALPHABET = "23456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
ID_LENGTH = 22
_LIMB = 4294967296  # 2**32


def uuid5_hex(name: Column) -> Column:
    """32 hex digits of the version-5 UUID of ``name`` in the DNS namespace."""
    digest = F.sha1(F.concat(F.unhex(F.lit(DNS_NAMESPACE_HEX)), F.encode(name, "UTF-8")))
    head = F.substring(digest, 1, 12)
    version_rest = F.substring(digest, 14, 3)        # byte 6 low nibble and byte 7
    variant_nibble = F.conv(F.substring(digest, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.conv(((variant_nibble.bitwiseAND(F.lit(3))).bitwiseOR(F.lit(8))).cast("string"), 10, 16))
    tail = F.substring(digest, 18, 15)
    return F.concat(head, F.lit("5"), version_rest, variant, tail)


def _divide(limbs: Column) -> Column:
    """One long division of the 4-limb number by 57: struct(limbs=quotient, digit=remainder)."""
    q = []
    rem = F.lit(0).cast("bigint")
    for i in range(4):
        cur = rem * F.lit(_LIMB) + limbs[i]
        q.append(F.floor(cur / F.lit(57)).cast("bigint"))
        rem = F.pmod(cur, F.lit(57))
    return F.struct(F.array(*q).alias("limbs"), rem.cast("int").alias("digit"))


def public_id(uri: Column) -> Column:
    """Base-57 short id of the version-5 UUID of ``uri``; equal URIs give equal ids."""
    hexed = uuid5_hex(uri)
    limbs = F.array(*[F.conv(F.substring(hexed, 1 + 8 * i, 8), 16, 10).cast("bigint") for i in range(4)])
    start = F.struct(limbs.alias("limbs"), F.lit("").alias("text"))

    def step(acc: Column, _i: Column) -> Column:
        d = _divide(acc["limbs"])
        digit = F.substring(F.lit(ALPHABET), d["digit"] + 1, 1)
        return F.struct(d["limbs"].alias("limbs"), F.concat(digit, acc["text"]).alias("text"))

    done = F.aggregate(F.sequence(F.lit(1), F.lit(ID_LENGTH)), start, step)
    return F.when(uri.isNotNull(), done["text"])
