"""Homomorphic document fingerprints as Spark column expressions.

A document is a multiset of paragraphs. Each paragraph is hashed to a wide
vector of numbers and the document's fingerprint is their sum, number by
number, modulo a power of two. Sums do not depend on order, so documents with
the same paragraphs in any order have equal fingerprints, and a paragraph is
inserted or deleted by adding or subtracting its own fingerprint.

A paragraph's vector has three parts: eight 32-bit hashes of the paragraph,
which make equal fingerprints of different paragraphs improbable; the number
of its phrases (the stretches between punctuation marks); and, for each of 64
hash bits, how many of its phrases have that bit set, two counters to a
number. Documents that share phrases have similar counters, so fingerprints
alone tell how alike two documents are. The hashes are fast, not secret: they
guard against accidents, not against texts built to collide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PARAGRAPH_HASHES = 8
HALF = (1 << 32) - 1
#: The lowest bit of either half of a 64-bit number.
PAIR = 1 | 1 << 32
PHRASE_END = "[.,;:!?\n、。，！：；？]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(values: Column, term: Callable[[Column], Column]) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, value: total + term(value))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, an array of 41 numbers.

    Paragraphs are the text's lines; null counts as the empty text, which is
    one empty paragraph. Phrases are compared without the blanks around them
    and empty ones do not count.
    """

    # The number of a hash comes first, so paragraphs that collide in one hash differ in the others.
    def hashed(paragraphs: Column) -> Column:
        sums = [_total(paragraphs, lambda p, i=i: F.xxhash64(F.lit(i), p).bitwiseAND(F.lit(HALF))) for i in range(8)]
        return F.array(*(total.bitwiseAND(F.lit(HALF)) for total in sums))

    def counted(hashes: Column) -> Column:
        def bit(k: Column) -> Column:
            return _total(hashes, lambda h: F.call_function("shiftrightunsigned", h, k).bitwiseAND(F.lit(PAIR)))

        return F.concat(F.array(F.size(hashes).cast("long")), F.transform(F.sequence(F.lit(0), F.lit(31)), bit))

    text = F.coalesce(text, F.lit(""))
    phrases = F.filter(F.transform(F.split(text, PHRASE_END), lambda p: F.trim(p)), lambda p: p != "")
    return F.concat(_let(F.split(text, "\n"), hashed), _let(F.transform(phrases, lambda p: F.xxhash64(p)), counted))


def _combined(a: Column, b: Column, sign: int) -> Column:
    summed = F.zip_with(a, b, lambda x, y: x + F.lit(sign) * y)
    return F.transform(summed, lambda x, i: F.when(i < PARAGRAPH_HASHES, x.bitwiseAND(F.lit(HALF))).otherwise(x))


def inserted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after inserting paragraphs, given theirs."""
    return _combined(fingerprint, paragraphs, 1)


def deleted(fingerprint: Column, paragraphs: Column) -> Column:
    """The fingerprint after deleting paragraphs that the document holds, given theirs."""
    return _combined(fingerprint, paragraphs, -1)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted documents are, from 0 to 1.

    It estimates the cosine between their phrase counts: 1 for equal
    fingerprints, near 0 for documents without a common phrase.
    """

    def centred(f: Column) -> Column:
        """Per hash bit, phrases with it minus phrases without it."""
        count = F.get(f, F.lit(PARAGRAPH_HASHES))
        pairs = F.slice(f, PARAGRAPH_HASHES + 2, 32)
        low = F.transform(pairs, lambda x: F.lit(2) * x.bitwiseAND(F.lit(HALF)) - count)
        high = F.transform(pairs, lambda x: F.lit(2) * F.shiftrightunsigned(x, 32) - count)
        return F.concat(low, high)

    def dot(x: Column, y: Column) -> Column:
        products = F.zip_with(x, y, lambda p, q: p.cast("double") * q)
        return F.aggregate(products, F.lit(0.0), lambda total, p: total + p)

    def cosine(x: Column, y: Column) -> Column:
        size = F.sqrt(dot(x, x) * dot(y, y))
        return F.when(size > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), dot(x, y) / size))).otherwise(F.lit(0.0))

    return F.when(a == b, F.lit(1.0)).otherwise(_let(centred(a), lambda x: _let(centred(b), lambda y: cosine(x, y))))


def as_text(fingerprint: Column) -> Column:
    """The fingerprint in hexadecimal digits, 16 to a number."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")
