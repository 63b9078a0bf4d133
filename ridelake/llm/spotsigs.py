"""Document fingerprints by spot signatures, in DataFrame expressions only.

Common words of running text are anchors. The chain of content words that follows an anchor is a
signature; headlines, menus and advertisements have few anchors and hardly count. A fingerprint
is the set of a text's signatures.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "das dem den der des die ein eine im ist mit nicht sich und von zu "
    "au aux dans du en est et la le les par pas pour que qui sur un une "
    "como con del el los las no para por se su una y"
).split()
#: Each content word of a chain is among so many words after the one before it.
REACH = 4


def signatures(text: Column) -> Column:
    """The distinct signature hashes of a text, in ascending order.

    Without an anchor that content words follow, every word begins a chain; without any word, the
    whole text is one signature. A null or empty text has none.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def spots(found: Column) -> Column:
        """For each anchor its hash with the next two content words; `after` has the place of the next content word."""

        def hashed(common: Column) -> Column:
            def following(w: Column, i: Column) -> Column:
                return F.coalesce(*(F.when(~F.get(common, i + k), i + k) for k in range(1, REACH + 1)))

            def chain(after: Column) -> Column:
                return F.transform(
                    found,
                    lambda w, i: F.when(
                        F.get(common, i) & F.get(after, i).isNotNull(),
                        F.xxhash64(w, F.get(found, F.get(after, i)), F.get(found, F.get(after, F.get(after, i)))),
                    ),
                )

            return _named(F.transform(found, following), chain)

        return F.array_compact(_named(F.transform(found, lambda w: w.isin(ANCHORS)), hashed))

    def plain(found: Column) -> Column:
        return F.transform(found, lambda w, i: F.xxhash64(w, *(F.get(found, i + k) for k in (1, 2))))

    def chosen(found: Column) -> Column:
        whole = F.when(text == "", F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(text)))
        return _named(spots(found), lambda own: F.when(F.size(own) > 0, own).when(F.size(found) > 0, plain(found)).otherwise(whole))

    return F.array_sort(F.array_distinct(_named(words, chosen)))


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def fingerprint(found: Column) -> Column:
    """Signatures as one string: 16 hexadecimal digits each."""
    return F.array_join(F.transform(found, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty ones are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / (F.size(a) + F.size(b) - shared))
