"""Column expressions for text spans, in code points, whose cost is proportional to text length.

Spark's functions return regex matches but not their offsets, and can only seek in UTF-8 by scanning
from the start. A naive approach would take quadratic time on a long text with many spans.
"""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    greatest,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    sequence,
    size,
    split,
    substring,
    transform,
    when,
    zip_with,
)

from stopwise.llm.columns import let

_BLOCK_SIZE = 256

# The decoder strips one leading byte-order mark, so prepend one to keep each slice intact.
_UTF32_BOM = b"\x00\x00\xfe\xff"


def exclusive_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute the exclusive prefix sum or maximum of an array of non-negative integers.

    Appending copies the array, so blocks are scanned separately, each seeded by the earlier blocks.
    """

    def scan_block(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, item: Column) -> Column:
            return concat(acc, array(merge(element_at(acc, -1), item)))

        return aggregate(
            items,
            array(initial),
            append_next,
            lambda acc: F.slice(acc, 1, size(acc) - 1),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = sequence(lit(1), size(items) + 1, lit(_BLOCK_SIZE))
        return transform(block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    def scan_all_blocks(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: merge(acc, x))
        )
        return flatten(zip_with(blocks, scan_block(totals, lit(0)), scan_block))

    return let(let(values, split_into_blocks), scan_all_blocks)


def match_starts(text: Column, pattern: Column, matches: Column) -> Column:
    """Compute the start offsets of a pattern's ``matches`` from the gap lengths between them."""

    def compute_starts(gap_lengths: Column) -> Column:
        strides = transform(matches, lambda match, i: gap_lengths[i] + length(match))
        return transform(
            exclusive_scan(strides, operator.add),
            lambda offset, i: offset + gap_lengths[i],
        )

    return let(transform(split(text, pattern), lambda gap: length(gap)), compute_starts)


def encode_utf32(text: Column) -> Column:
    """Encode text as four bytes per code point, so :func:`slice_indexed_text` can seek directly."""
    return encode(text, "UTF-32")


def slice_indexed_text(
    utf32_text: Column, start: Column, end: Column | None = None
) -> Column:
    """Decode code points ``[start, end)`` of :func:`encode_utf32` output, clamped to its bounds."""
    byte_offset = 4 * greatest(start, lit(0))
    n_bytes = (length(utf32_text) if end is None else 4 * end) - byte_offset
    return decode(
        concat(lit(_UTF32_BOM), substring(utf32_text, byte_offset + 1, n_bytes)),
        "UTF-32",
    )


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum of a digit string modulo 10, which is 0 if the check digit is valid."""

    def weight_digit(character: Column, index: Column) -> Column:
        product = (F.ascii(character) - ord("0")) * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(weighted_digits, lit(0), lambda acc, x: (acc + x) % 10)


def iban_remainder(iban: Column) -> Column:
    """Return an IBAN's ISO 7064 mod-97 remainder, which is 1 if the check digits are valid."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        code = F.ascii(character)
        as_digit = 10 * remainder + code - ord("0")
        as_letter = 100 * remainder + code - ord("7")
        return when(code <= ord("9"), as_digit).otherwise(as_letter) % 97

    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder)
