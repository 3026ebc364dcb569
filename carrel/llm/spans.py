"""Column expressions for detecting and replacing text spans.

Offsets are 0-based code point positions, and span ends are exclusive. Nothing here triggers a
shuffle, and the cost is close to linear in text length regardless of the number of spans.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it per array element."""
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def index_range(start: Column, stop: Column) -> Column:
    """Return the integers in [start, stop), or an empty array if `stop` is not greater."""
    return F.when(stop > start, F.sequence(start, stop - 1)).otherwise(F.array())


def array_take(values: Column, indices: Column) -> Column:
    """Select array elements by 0-based index, returning null for out-of-range indices."""
    return let(
        values, lambda array: F.transform(indices, lambda index: F.get(array, index))
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute a running sum or maximum of non-negative integers, doubling the stride each pass."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        num_passes = F.ceil(F.log2(F.size(array))).cast("int")
        return F.aggregate(index_range(F.lit(0), num_passes), array, scan_step)

    return let(values, scan)


@dataclass(frozen=True)
class Detector:
    """Regex detector for one `kind` of span, with an optional `accepts` predicate on each match.

    Matches are leftmost and non-overlapping. `marks` is an optional substring prefilter: every
    match must contain one of them, so texts that contain none are skipped.
    """

    kind: str
    pattern: str
    marks: Sequence[str] = ()
    accepts: Callable[[Column], Column] | None = None

    def spans(self, text: Column) -> Column:
        """Return the matches in order as an array of (start, end, kind, value) structs."""
        matches = F.regexp_extract_all(text, F.lit(self.pattern), 0)
        if self.marks:
            passes_prefilter = reduce(
                operator.or_, [text.contains(marker) for marker in self.marks]
            )
            matches = F.when(passes_prefilter, matches).otherwise(F.array())
        candidates = let(matches, lambda values: self._placed(text, values))
        return (
            F.filter(candidates, lambda span: self.accepts(span.value))
            if self.accepts
            else candidates
        )

    def _placed(self, text: Column, matches: Column) -> Column:
        """Derive span offsets from match and gap lengths, since Spark does not report them."""
        count = F.size(matches)
        gaps = F.when(
            count > 0, F.slice(F.split(text, self.pattern), 1, count)
        ).otherwise(matches)
        end_deltas = F.zip_with(
            gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
        )
        return F.zip_with(
            matches,
            prefix_scan(end_deltas, operator.add),
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                F.lit(self.kind).alias("kind"),
                value.alias("value"),
            ),
        )


def detect_spans(text: Column, detectors: Sequence[Detector]) -> Column:
    """Return the spans from all detectors, ordered by detector and then by start offset."""
    return F.concat(*[detector.spans(text) for detector in detectors])


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in a text. Overlapping spans merge and use the first one's replacement."""
    edits = F.transform(
        spans,
        lambda span: F.struct(
            span.start.alias("start"),
            (span.start - span.end).alias("longest_first"),
            span.end.alias("end"),
            replacement(span).alias("new"),
        ),
    )

    def apply_edits(characters: Column, sorted_edits: Column) -> Column:
        def build_fragment(prev_end: Column, edit: Column) -> Column:
            unchanged = array_take(
                characters,
                index_range(prev_end, F.coalesce(edit.start, F.size(characters))),
            )
            return F.concat_ws("", unchanged, F.when(edit.start >= prev_end, edit.new))

        prev_ends = F.array_prepend(prefix_scan(sorted_edits.end, F.greatest), 0)
        return F.array_join(F.zip_with(prev_ends, sorted_edits, build_fragment), "")

    edited_text = let(
        F.split(text, ""),
        lambda characters: let(
            F.sort_array(edits),
            lambda sorted_edits: apply_edits(characters, sorted_edits),
        ),
    )
    return F.when(F.size(spans) > 0, edited_text).otherwise(text)
