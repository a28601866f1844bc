"""Document fingerprints of closed syncmers.

A k-mer is a string of ``k`` bytes of the UTF-8 text. Among the hashes of its
inner substrings of ``s`` bytes, the least one stands somewhere; the k-mer is an
anchor if that is at its first or last place. Whether a k-mer is chosen depends
on its own bytes alone, so an edit changes the anchors that it touches and no
others, and any ``k - s`` neighbouring k-mers hold at least one anchor.

A fingerprint lists the anchors as pairs of hash and position. Two fingerprints
match where the same anchor stands at about the same place in both texts.
Everything here is a column expression: texts are neither moved nor joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 37
S = 6
# How far apart (in bytes) an anchor may stand in two texts and still match.
REACH = 1024
# Bytes whose inner substrings are held at a time.
PIECE = 1024

POSITION_BITS = 31
POSITION = (1 << POSITION_BITS) - 1


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def as_bytes(text: Column) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _entry(data: Column, at: Column, length: int) -> Column:
    """Hash (upper 33 bits) and place from 1 (lower 31 bits) of a substring as one number."""
    return F.xxhash64(F.substring(data, at, F.lit(length))).bitwiseAND(F.lit(~POSITION)).bitwiseOR(at)


def _position(entry: Column) -> Column:
    return entry.bitwiseAND(F.lit(POSITION))


def _less_of_pairs(by: int) -> Callable[[Column], Column]:
    """At every place the lesser of its value and the one ``by`` places on."""
    return lambda values: F.zip_with(
        values, F.slice(values, by + 1, F.greatest(F.size(values) - by, F.lit(0))), lambda x, y: F.least(x, y)
    )


def least_ahead(values: Column, places: int) -> Column:
    """At every place the least of ``places`` values from there on (fewer at the end)."""
    width, least = 1, values
    while width < places:
        by = min(width, places - width)
        least = let(least, _less_of_pairs(by))
        width += by
    return least


def closed_syncmers(data: Column, k: int = K, s: int = S) -> Column:
    """The closed syncmers of ``data`` (binary) in order, as ``array<long>`` of hash and position.

    Of equal inner substrings the first counts as the least. Inner substrings
    are held for one piece of a long text at a time.
    """
    places = k - s + 1

    def of_bytes(data: Column) -> Column:
        n = F.octet_length(data)

        def of_piece(start: Column) -> Column:
            return let(F.substring(data, start + 1, F.lit(PIECE + k - 1)), lambda piece: within(piece, start))

        pieces = F.transform(F.sequence(F.lit(0), n - k, F.lit(PIECE)), of_piece)
        return F.when(n < k, F.array().cast("array<long>")).otherwise(F.flatten(pieces))

    def within(piece: Column, start: Column) -> Column:
        size = F.octet_length(piece)
        inner = F.transform(F.sequence(F.lit(1), size - s + 1), lambda at: _entry(piece, at, s))

        def closed(least: Column) -> Column:
            # The least one stands 0 to places - 1 bytes on; only these two leave no remainder.
            return F.filter(F.sequence(F.lit(1), size - k + 1), lambda at: (_position(F.element_at(least, at)) - at) % (places - 1) == 0)

        return F.transform(let(least_ahead(inner, places), closed), lambda at: _entry(piece, at, k) + (start - 1))

    return let(data, of_bytes)


def joined(a: Column, in_a: Column, b: Column, in_b: Column, k: int = K, s: int = S) -> Column:
    """Closed syncmers of ``a`` followed by ``b`` (both binary), without reading them again.

    ``in_a`` and ``in_b`` are those of texts that start with ``a`` and ``b``.
    Only the k-mers across the seam are new.
    """

    def inside(found: Column, data: Column) -> Column:
        return let(F.octet_length(data) - k, lambda last: F.filter(found, lambda x: _position(x) <= last))

    n = F.octet_length(a)
    before = F.least(n, F.lit(k - 1))
    seam = F.concat(F.substring(a, n - before + 1, before), F.substring(b, F.lit(1), F.lit(k - 1)))
    at_seam = let(n - before, lambda by: F.transform(closed_syncmers(seam, k, s), lambda x: x + by))
    return F.concat(inside(in_a, a), at_seam, let(n, lambda by: F.transform(inside(in_b, b), lambda x: x + by)))


def anchors(text: Column, k: int = K, s: int = S, found: Column | None = None) -> Column:
    """Anchors of a text in order, as ``array<long>``: its closed syncmers (``found``, where they are known).

    A text of fewer than ``2k - s`` bytes may hold none; all its inner
    substrings are its anchors. An empty or null text has none. Texts are read
    whole, up to 2 GB.
    """

    def every(data: Column) -> Column:
        last = F.greatest(F.octet_length(data) - s, F.lit(0)) + 1
        return F.transform(F.sequence(F.lit(1), last), lambda at: _entry(data, at, s) - 1)

    n = F.octet_length(F.coalesce(text, F.lit("")))
    return (
        F.when(n == 0, F.array().cast("array<long>"))
        .when(n < 2 * k - s, let(as_bytes(text), every))
        .otherwise(closed_syncmers(as_bytes(text), k, s) if found is None else found)
    )


def fingerprint(found: Column) -> Column:
    """Anchors as text: 16 hexadecimal digits each, the first bit set so that none is shorter."""
    return F.array_join(F.transform(found, lambda a: F.hex(a.bitwiseOR(F.lit(-(1 << 63))))), "")


def likeness(a: Column, b: Column, reach: int = REACH) -> Column:
    """Share of the anchors of both texts that the other text holds within ``reach`` bytes, from 0 to 1.

    Equal texts have 1, two texts without anchors included.
    """
    def marked(found: Column, side: int) -> Column:
        # 31 bits of the hash, the position and the side, as a positive number.
        return F.transform(found, lambda x: F.shiftleft(x.bitwiseAND(F.lit((1 << 62) - 1)), 1) + side)

    def matched(gap: Column) -> Column:
        # An odd gap lies between two sides, a small one between equal hashes.
        return (gap <= 2 * reach + 1) & (gap % 2 == 1)

    def share(order: Column) -> Column:
        # Equal anchors are neighbours now, the nearest ones first.
        held = F.filter(
            order,
            lambda x, i: F.coalesce(matched(x - F.get(order, i - 1)), F.lit(False))
            | F.coalesce(matched(F.get(order, i + 1) - x), F.lit(False)),
        )
        return F.when(F.size(order) == 0, F.lit(1.0)).otherwise(F.size(held) / F.size(order))

    return let(F.sort_array(F.concat(marked(a, 0), marked(b, 1))), share)


def with_fingerprint(docs: DataFrame, text_col: str = "text", k: int = K, s: int = S) -> DataFrame:
    """``docs`` with the column ``fingerprint`` of each whole text.

    Equal texts have equal fingerprints; a null text counts as the empty one,
    whose fingerprint is empty. Every row and column stays, repeated rows
    included; a column of that name is replaced.
    """
    return docs.withColumn("fingerprint", fingerprint(anchors(F.col(text_col), k, s)))
