"""Find and replace text spans using Spark built-in functions.

Offsets are zero-based code point positions with exclusive ends. Spark scans a string to reach an
offset, so this module avoids taking a substring of the text per span. This keeps the cost linear
in the text length regardless of the number of spans.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.llm.common.arrays import let, prefix_scan

CONTEXT_CHARS = 48

_WIDE, _WIDE_BYTES = "UTF-32", 4
# The decoder strips a leading byte order mark (BOM), so prepend one to preserve any in the text.
_UTF32_BOM = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class SpanPattern:
    """A regular expression that matches candidate spans of one kind.

    ``lead`` is a prefix pattern that must directly precede a span but is excluded from it.
    ``clue`` is a cheaper prefilter regex that must match every text containing a span.
    """

    kind: str
    pattern: str
    lead: str = ""
    clue: str = ""

    def matches(self, text: Column) -> Column:
        """Return leftmost non-overlapping matches as ``(kind, start, end, value, before, after)``.

        The context on either side is truncated at the adjacent match.
        """
        full_pattern = f"(?:{self.lead})(?:{self.pattern})"

        def build_spans(matches: Column, gaps: Column) -> Column:
            offset_deltas = F.transform(
                matches, lambda match, i: F.length(gaps[i]) + F.length(match)
            )
            return F.transform(
                prefix_scan(offset_deltas, operator.add),
                lambda end, i: self._span(matches[i], end, gaps[i], gaps[i + 1]),
            )

        return let(
            F.regexp_extract_all(text, F.lit(full_pattern), 0),
            lambda matches: F.when(
                F.size(matches) > 0,
                let(
                    F.split(text, full_pattern), lambda gaps: build_spans(matches, gaps)
                ),
            ).otherwise(F.array()),
        )

    def _span(
        self, match: Column, end: Column, left_gap: Column, right_gap: Column
    ) -> Column:
        prefix = (
            F.regexp_extract(match, f"^(?:{self.lead})", 0) if self.lead else F.lit("")
        )
        length = F.length(match) - F.length(prefix)
        return F.struct(
            F.lit(self.kind).alias("kind"),
            (end - length).alias("start"),
            end.alias("end"),
            F.substring(match, F.length(prefix) + 1, length).alias("value"),
            F.substring(
                F.concat(left_gap, prefix), -CONTEXT_CHARS, CONTEXT_CHARS
            ).alias("before"),
            F.substring(right_gap, 1, CONTEXT_CHARS).alias("after"),
        )


def find_all(text: Column, patterns: list[SpanPattern]) -> Column:
    """Return the matches of all patterns, which may overlap. Each distinct prefilter runs once."""
    match_groups = []
    for prefilter in dict.fromkeys(pattern.clue for pattern in patterns):
        matches = F.concat(
            *[
                pattern.matches(text)
                for pattern in patterns
                if pattern.clue == prefilter
            ]
        )
        match_groups.append(F.when(text.rlike(prefilter), matches).otherwise(F.array()))
    return F.concat(*match_groups)


def running_max_end(spans: Column) -> Column:
    """Return the maximum end offset before each span, followed by the overall maximum.

    ``spans`` must be sorted by start offset.
    """
    return F.array_prepend(prefix_scan(spans["end"], F.greatest), 0)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text``. ``spans`` must be sorted by start offset.

    Overlapping spans are merged and use the first span's replacement. Null text returns null.
    """

    def rebuild_text(encoded_text: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            raw_bytes = F.substring(
                encoded_text, _WIDE_BYTES * start + 1, _WIDE_BYTES * (end - start)
            )
            return F.decode(F.concat(F.lit(_UTF32_BOM), raw_bytes), _WIDE)

        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(max_ends[i], span["start"]), replacement(span)
            )
            return F.when(span["start"] >= max_ends[i], segment)

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), tail)

    replaced = let(
        F.encode(text, _WIDE),
        lambda encoded: let(
            running_max_end(spans), lambda ends: rebuild_text(encoded, ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
