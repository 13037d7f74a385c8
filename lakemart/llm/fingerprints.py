"""Document fingerprints from closed syncmers, with Spark's own functions only.

A run of ``RUN`` words is an anchor when the smallest hash of its inner runs of ``INNER``
words lies at its first or last place. That depends on the run alone, not on the text
around it, so a passage has the same anchors wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, functions as F

RUN = 8
INNER = 2
SPACE = r"[\x20\x09-\x0D]+"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def syncmers(text: Column | str) -> Column:
    """Hashes of the anchors of a text, in their order, as an array of integers.

    Words are split at ASCII white space and compared as they are. A text in which no run
    is an anchor, as those of fewer than ``RUN`` words, has one made of all its words; a
    null, empty or blank text none. Equal texts have equal anchors.
    """
    text = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def inner(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - INNER), lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(INNER)]))

    def anchors(h: Column) -> Column:
        places = RUN - INNER  # from the first inner run to the last
        is_closed = lambda s: lambda i: F.least(F.get(s, i), F.get(s, i + places)) <= F.array_min(F.slice(s, i + 2, places - 1))
        starts = _let(inner(h), lambda s: F.filter(F.sequence(F.lit(0), F.size(h) - RUN), is_closed(s)))
        return F.transform(starts, lambda i: F.xxhash64(F.slice(h, i + 1, RUN)))

    none = F.array().cast("array<long>")
    whole = lambda h: F.when(F.size(h) == 0, none).otherwise(F.array(F.xxhash64(h)))
    found = lambda h: F.when(F.size(h) >= RUN, anchors(h)).otherwise(none)
    return _let(hashes, lambda h: _let(found(h), lambda a: F.when(F.size(a) > 0, a).otherwise(whole(h))))


def fingerprint(anchors: Column | str) -> Column:
    """The anchors as text: hexadecimal numbers, separated by blanks."""
    return F.array_join(F.transform(anchors, lambda a: F.lower(F.hex(a))), " ")


def likeness(a: Column | str, b: Column | str) -> Column:
    """Share of two texts' distinct anchors that they have in common, 0 to 1; 1 if neither has any."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
