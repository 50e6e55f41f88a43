"""Document fingerprints by Order MinHash.

A k-mer here is a run of ``k`` words, numbered by its occurrence so that a
repeated one counts as often as it occurs.  Every numbered k-mer has a hash;
the hash deals it to one of ``slots`` slots, and each slot keeps its
``tuple_size`` smallest k-mers.  They are put back into text order and hashed
together, so a slot of two texts agrees only if the same k-mers occur in the
same order: the share of equal slots falls with the edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.llm.common import bound, words

K = 2
SLOTS = 64
TUPLE_SIZE = 2
#: A numbered k-mer is one integer: 39 bits of hash, then 24 bits of word position.
PLACE_BITS = 24


def _numbered(hashes: Column) -> Column:
    """Hashes of (k-mer, occurrence number) with their positions, as sortable integers."""
    last = F.lit((1 << PLACE_BITS) - 1)
    join = lambda h, i: F.shiftleft(F.shiftrightunsigned(h, PLACE_BITS + 1), PLACE_BITS) + F.least(i, last).cast("long")

    def repeated(hs: Column) -> Column:
        ordered = F.array_sort(F.transform(hs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def number(s: Column) -> Column:
            starts = F.filter(F.transform(s, lambda x, j: F.when(F.coalesce(x["h"] == F.get(s, j - 1)["h"], F.lit(False)), -1).otherwise(j)),
                              lambda j: j >= 0)

            def runs(b: Column) -> Column:
                each = F.transform(b, lambda at, r: F.transform(
                    F.slice(s, at + 1, F.coalesce(F.get(b, r + 1), F.size(s)) - at),
                    lambda x, o: join(F.when(o == 0, x["h"]).otherwise(F.xxhash64(x["h"], o)), x["i"])))
                return F.flatten(each)

            return bound(starts, runs)

        return bound(ordered, number)

    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.transform(hashes, join)).otherwise(repeated(hashes))


def order_minhash(text: Column, k: int = K, slots: int = SLOTS, tuple_size: int = TUPLE_SIZE) -> Column:
    """The fingerprint of ``text``: for each slot that holds a k-mer, its number and the hash of its k-mers (2 + 4 hex digits).

    ``slots`` is a power of two up to 256.  A text with fewer than ``k`` words
    is one k-mer; a null or wordless text has an empty fingerprint.
    """
    shift = PLACE_BITS + 39 - (slots.bit_length() - 1)
    slot = lambda x: F.shiftright(x, shift)

    def kmers(w: Column) -> Column:
        head = F.slice(w, 1, F.greatest(F.size(w) - (k - 1), F.least(F.size(w), F.lit(1))))
        return F.transform(head, lambda x, i: F.xxhash64(x, *[F.get(w, i + j) for j in range(1, k)]))

    def choose(s: Column) -> Column:
        return bound(F.filter(s, lambda x, i: (i < tuple_size) | (slot(x) != slot(F.get(s, i - tuple_size)))), marks)

    def marks(kept: Column) -> Column:
        first = F.filter(F.transform(kept, lambda x, i: F.when((i == 0) | (slot(x) != slot(F.get(kept, i - 1))), i).otherwise(-1)),
                         lambda i: i >= 0)

        def mark(i: Column) -> Column:
            number = slot(F.get(kept, i))
            own = F.filter(F.slice(kept, i + 1, tuple_size), lambda x: slot(x) == number)
            ordered = F.array_sort(F.transform(own, lambda x: F.struct(
                x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).alias("i"), F.shiftright(x, PLACE_BITS).alias("h"))))
            digest = F.xxhash64(F.transform(ordered, lambda x: x["h"]))
            return F.concat(F.lpad(F.hex(number), 2, "0"), F.lpad(F.hex(digest.bitwiseAND(F.lit(0xFFFF))), 4, "0"))

        return F.lower(F.array_join(F.transform(first, mark), ""))

    hashes = bound(words(text), kmers)
    return bound(F.sort_array(bound(hashes, _numbered)), choose)


def likeness(a: Column, b: Column) -> Column:
    """Share of equal slots among those filled in either fingerprint, 0 to 1; equal fingerprints give 1."""
    slots = lambda c: F.regexp_extract_all(c, F.lit("(..)...."), F.lit(1))
    marks = lambda c: F.regexp_extract_all(c, F.lit("......"), F.lit(0))
    filled = F.size(F.array_union(slots(a), slots(b)))
    return F.when(a == b, F.lit(1.0)).otherwise(F.size(F.array_intersect(marks(a), marks(b))) / F.greatest(filled, F.lit(1)))
