"""Utilities for text spans, represented as ``(start, end)`` offsets with an exclusive end."""

from collections.abc import Iterable

Span = tuple[int, int]

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping and adjacent spans and return them in sorted order."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def remove_spans(text: str, spans: list[Span]) -> str:
    """Remove spans from the text. They must be sorted and disjoint, as from `merge_spans`."""
    boundaries = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
