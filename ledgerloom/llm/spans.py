"""Finding and replacing stretches of text with SQL functions, in time about linear in the text.

A span is a struct with `start` and `end`, counted in code points from 0, the end exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.columns import let, prefix_scan

_CONTEXT_CHARACTERS = 48
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: str, kind: str) -> Column:
    """The leftmost, non-overlapping matches as spans with their `kind`, `value`, and the text `before` and `after`."""

    def located(values: Column, gaps: Column) -> Column:
        ends = prefix_scan(
            F.transform(values, lambda value, at: F.length(gaps[at]) + F.length(value)),
            lambda a, b: a + b,
        )
        return F.transform(
            ends,
            lambda end, at: F.struct(
                (end - F.length(values[at])).alias("start"),
                end.alias("end"),
                F.lit(kind).alias("kind"),
                values[at].alias("value"),
                F.substring(gaps[at], -_CONTEXT_CHARACTERS, _CONTEXT_CHARACTERS).alias(
                    "before"
                ),
                F.substring(gaps[at + 1], 1, _CONTEXT_CHARACTERS).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound: located(values, bound))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), with_gaps)


def replace_spans(
    text: Column, spans: Column, filler: Callable[[Column, Column], Column]
) -> Column:
    """The text with `filler(span, length)` in the place of each span, or of the length that earlier ones left of it."""

    def rebuilt(wide: Column, ordered: Column, reached: Column) -> Column:
        def stretch(start: Column, end: Column) -> Column:
            characters = F.substring(
                wide, start * 4 + 1, F.greatest(end - start, F.lit(0)) * 4
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), characters), "UTF-32")

        def up_to_end_of(span: Column, at: Column) -> Column:
            done = F.coalesce(F.get(reached, at - 1), F.lit(0))
            left = span["end"] - F.greatest(span["start"], done)
            return F.when(
                left > 0, F.concat(stretch(done, span["start"]), filler(span, left))
            )

        rest = stretch(F.element_at(reached, -1), F.length(text))
        return F.concat(F.array_join(F.transform(ordered, up_to_end_of), ""), rest)

    def in_order(ordered: Column) -> Column:
        reached = prefix_scan(
            F.transform(ordered, lambda span: span["end"]), F.greatest
        )
        # Cutting UTF-8 at a code point means walking there from its start. At four bytes each, it doesn't.
        return let(
            F.encode(text, "UTF-32"),
            lambda wide: let(reached, lambda bound: rebuilt(wide, ordered, bound)),
        )

    return F.when(F.size(spans) > 0, let(F.sort_array(spans), in_order)).otherwise(text)
