"""Regex-based span extraction. Offsets are in code points, and end offsets are exclusive."""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class Finder:
    """A matching rule for one kind of span.

    Attributes:
        kind: The label assigned to matched spans.
        pattern: A regex matched left to right without overlap. It must run in linear time on any
            input.
        hint: An RE2 prefilter that must match every text containing a span. Other texts are
            skipped without being converted from Arrow to Python.
        accept: A predicate that validates each match. Rejected matches are not rescanned.
    """

    kind: str
    pattern: re.Pattern
    hint: str
    accept: Callable[[re.Match], bool] = bool


def find_spans(texts: pa.Array, finders: Sequence[Finder]) -> dict[int, list[Span]]:
    """Map the row index of each matching text to its spans, ordered by finder and then start."""
    rows_by_hint = {
        hint: _find_matching_indices(texts, hint)
        for hint in {finder.hint for finder in finders}
    }
    spans_by_row = defaultdict(list)
    for finder in finders:
        for row in rows_by_hint[finder.hint]:
            for match in filter(
                finder.accept, finder.pattern.finditer(texts[row].as_py())
            ):
                spans_by_row[row].append(Span(finder.kind, *match.span()))
    return dict(spans_by_row)


def coverage_mask(spans: Sequence[Span], length: int) -> np.ndarray:
    """Return a boolean mask of the characters covered by any span."""
    mask = np.zeros(length, bool)
    for span in spans:
        mask[span.start : span.end] = True
    return mask


def _find_matching_indices(texts: pa.Array, pattern: str) -> list[int]:
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()
