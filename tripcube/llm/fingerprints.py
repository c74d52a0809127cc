"""Document fingerprints by order min-hash, in Spark SQL functions only.

A text's k-mers are its runs of `K` words. Each is numbered by its occurrence, so that repeats count,
and hashed. The hashes fall into `BINS` bins; each bin keeps its `PICKED` smallest, puts them
back into the order of the text and hashes them together. Two texts agree in a bin if they
share the same k-mers in the same order, which makes the share of bins in which they agree a
measure that follows their edit distance and not only their vocabulary (Marçais et al.,
"Locality-sensitive hashing for the edit distance", 2019).

Equal texts have equal fingerprints. A NULL text counts as empty. Texts without words have an
empty fingerprint and are like each other only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 2
BINS = 32
PICKED = 2

# A k-mer is one long, which sorts fast: 40 bits of its hash, then its place in the text. The places of
# texts of over 2^24 words are counted in steps.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
BIN_BITS = BINS.bit_length() - 1
REST_BITS = 64 - PLACE_BITS - BIN_BITS
BLANKS = " \t\n\x0b\f\r"


def _hash_of(kmer: Column) -> Column:
    return F.shiftright(kmer, PLACE_BITS)


def _bin_of(kmer: Column) -> Column:
    return F.shiftright(kmer, 64 - BIN_BITS)


def _packed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(~PLACE)).bitwiseOR(place)


def _occurrence(kmers: Column, kmer: Column, at: Column) -> Column:
    """How many k-mers before index `at` of the sorted array `kmers` have the same hash.

    They lie side by side, so steps of falling powers of two find the first of them.
    """
    same = lambda back: _hash_of(F.get(kmers, at - back)) == _hash_of(kmer)
    powers = F.transform(
        F.sequence(F.ceil(F.log2(F.size(kmers) + 1)).cast("int"), F.lit(0), F.lit(-1)),
        lambda p: F.pow(F.lit(2), p).cast("int"),
    )
    search = F.aggregate(
        powers, F.lit(0), lambda back, step: F.when((back + step <= at) & same(back + step), back + step).otherwise(back)
    )
    return search


def _renumbered(repeats: Column, kmer: Column, at: Column) -> Column:
    """A repeated k-mer with a hash of its occurrence in place of its own."""
    number = _occurrence(repeats, kmer, at) + 1
    return _packed(F.xxhash64(_hash_of(kmer), number), kmer.bitwiseAND(F.lit(PLACE)))


def with_fingerprint(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Adds `name`: an array of 64-bit codes, one for each bin that holds k-mers of column `text`."""
    trimmed = F.btrim(F.coalesce(F.col(text), F.lit("")), F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[\\x20\\x09-\\x0D]+"))
    step = F.greatest(F.lit(0), F.ceil(F.log2((F.size("_words") + 1) / F.lit(PLACE + 1.0))).cast("int"))
    kmers = F.sort_array(
        F.transform(
            "_words",
            lambda w, i: _packed(F.xxhash64(w, *(F.get("_words", i + j) for j in range(1, K))), F.call_function("shiftright", i, F.col("_step"))),
        )
    )
    # The first occurrence of a k-mer keeps its hash, later ones get a hash of their own.
    repeated = lambda x, i: (i > 0) & (_hash_of(F.get("_kmers", i - 1)) == _hash_of(x))
    later = F.transform("_repeats", lambda x, i: _renumbered(F.col("_repeats"), x, i))
    numbered = F.sort_array(F.concat(F.filter("_kmers", lambda x, i: ~repeated(x, i)), later))
    smallest = F.filter(
        "_numbered", lambda x, i: (i < PICKED) | (_bin_of(F.get("_numbered", i - PICKED)) != _bin_of(x))
    )
    # Back into the order of the text within each bin: bin, place, rest of the hash.
    in_order = F.sort_array(
        F.transform(
            "_smallest",
            lambda x: F.shiftleft(_bin_of(x), 64 - BIN_BITS)
            .bitwiseOR(F.shiftleft(x.bitwiseAND(F.lit(PLACE)), REST_BITS))
            .bitwiseOR(_hash_of(x).bitwiseAND(F.lit((1 << REST_BITS) - 1))),
        )
    )
    rest_of = lambda x: x.bitwiseAND(F.lit((1 << REST_BITS) - 1))
    first = lambda x, i: (i == 0) | (_bin_of(F.get("_ordered", i - 1)) != _bin_of(x))
    after = lambda x, i: [
        F.when(_bin_of(F.get("_ordered", i + j)) == _bin_of(x), rest_of(F.get("_ordered", i + j))) for j in range(1, PICKED)
    ]
    codes = F.filter(
        F.transform("_ordered", lambda x, i: F.when(first(x, i), F.xxhash64(_bin_of(x), rest_of(x), *after(x, i)))),
        lambda c: c.isNotNull(),
    )
    steps = {
        "_words": words, "_step": step, "_kmers": kmers, "_repeats": F.filter("_kmers", repeated), "_numbered": numbered, "_smallest": smallest,
        "_ordered": in_order, name: codes,
    }
    out = docs
    for column, value in steps.items():
        out = out.withColumn(column, value)
    return out.select(*docs.columns, name)


def fingerprint_text(codes: Column) -> Column:
    """A fingerprint as a string of hexadecimal codes."""
    return F.array_join(F.transform(codes, lambda c: F.lower(F.lpad(F.hex(c), 16, "0"))), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of bins in which two fingerprints agree, from 0 to 1; 1 for two empty ones."""
    agreed = F.size(F.array_intersect(one, other))
    bins = F.greatest(F.size(one), F.size(other))
    return F.when(bins == 0, F.lit(1.0)).otherwise(agreed / F.greatest(bins, F.lit(1)))
