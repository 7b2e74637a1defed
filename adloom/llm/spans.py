"""Helpers for text spans: arrays of (kind, start, end) with end-exclusive code point offsets."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adloom.functions.binding import let


def count_spans_of_kind(spans: Column, kind: str) -> Column:
    """Count the spans of the given kind."""
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(formatted, ",")


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in the text. Overlapping spans merge and use the first span's replacement.

    The cost is linear in the text length: the text is split into code points once, and a substring
    is kept wherever the k-th smallest end offset precedes the next start offset.
    """

    def apply_replacements(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(F.slice(inputs["letters"], start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(inputs["ends"], index - 1), F.lit(0))
            return F.when(
                prev_end <= span["start"],
                F.concat(slice_text(prev_end, span["start"]), replacement(span)),
            )

        suffix = slice_text(F.element_at(inputs["ends"], -1), F.size(inputs["letters"]))
        return F.concat(
            F.array_join(F.transform(inputs["spans"], render_segment), ""), suffix
        )

    inputs = F.struct(
        F.split(text, "").alias("letters"),
        F.array_sort(spans, lambda a, b: a["start"] - b["start"]).alias("spans"),
        F.sort_array(spans["end"]).alias("ends"),
    )
    return F.when(F.size(spans) > 0, let(inputs, apply_replacements)).otherwise(text)
