"""Line dedup by content-defined chunks, in built-in functions only.

A hash rolls over the hashes of a text's lines, and a chunk ends where that hash is less than at
the lines around it. The ends depend on nearby lines alone, so a block of lines is chunked alike
wherever it stands, and an inserted line disturbs only its neighbourhood. Strict minima cannot be
adjacent, which gives every chunk several lines (Bjørner, Blass and Gurevich, 2010). Where minima
tie, as in a run of one repeated line, chunks of the least length follow each other.

Digests only nominate chunks. Those that share one are then grouped by their bytes.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.documents import document_key
from hirelake.operators.salting import with_group_aggregates
from hirelake.sources.scratch import written

MIN_LINES = 2
WINDOW_LINES = 2

_CHUNK_KEY = ("doc", "first_line")


def remove_repeated_chunks(
    docs: DataFrame, min_lines: int = MIN_LINES, window: int = WINDOW_LINES
) -> DataFrame:
    """For each document ``doc_id``, what is left of its ``text``, ``removed``, ``removed_lines``.

    Lines end at line feeds and are compared exactly. The rolling hash covers ``window`` lines. A
    chunk has at least ``min_lines`` and on average ``2 * min_lines - 1``; shorter texts and blank
    chunks stay. ``removed`` lists the chunks that go by ``first_line``, from 0, and ``n_lines``.

    Of equal chunks the first in the document with the least ``doc_id`` stays. Rows with the same id
    and text are one document, and each gets its result. A null text stays null.

    Only whole chunks go. The edges of a repeated block or run may share their chunks with other
    lines and stay, and so may all of a block of a few lines.
    """
    if min_lines < 2 or not 1 <= window <= 64:
        raise ValueError("min_lines must be 2 or more, and window between 1 and 64")
    keyed = docs.select(document_key().alias("doc"), "text")
    chunked = _let(
        _split_lines(), lambda lines: _split_into_chunks(lines, min_lines, window)
    )
    chunks = written(keyed.select("doc", F.inline(chunked)))
    counted = with_group_aggregates(
        chunks, ["digest"], _CHUNK_KEY, copies=(F.sum, F.lit(1))
    )
    suspects = _group_chunks_by_document(counted.filter(F.col("copies") > 1))
    # All joins with the texts read one shuffle of them.
    contents = keyed.join(suspects, "doc").select(
        "doc", F.inline(_let(_split_lines(), _with_chunk_content))
    )
    place = F.struct(*_CHUNK_KEY)
    compared = with_group_aggregates(
        contents, ["content"], _CHUNK_KEY, first=(F.min, place)
    )
    repeats = _group_chunks_by_document(compared.filter(place != F.col("first")))

    removed = F.coalesce("chunks", F.array())
    rest = F.when(F.col("chunks").isNull(), F.col("text")).otherwise(
        _let(_split_lines(), _remove_chunks)
    )
    lines = F.aggregate(
        removed["n_lines"], F.lit(0).cast("long"), lambda total, n: total + n
    )
    return keyed.join(repeats, "doc", "left").select(
        "doc.doc_id",
        rest.alias("text"),
        removed.alias("removed"),
        lines.alias("removed_lines"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, not again for each element of an array."""
    return F.transform(F.array(value), body)[0]


def _split_lines() -> Column:
    return F.split("text", "\n")


def _split_into_chunks(lines: Column, min_lines: int, window: int) -> Column:
    """The chunks that aren't blank: ``first_line``, ``n_lines`` and ``digest``."""

    def described(first: Column, end: Column) -> Column:
        digest = _let(
            _join_line_range(lines, first, end - first),
            lambda content: F.when(content.rlike(r"\S"), F.xxhash64(content)),
        )
        return F.struct(
            first.alias("first_line"),
            (end - first).alias("n_lines"),
            digest.alias("digest"),
        )

    def between(cuts: Column) -> Column:
        return F.zip_with(
            F.array_prepend(cuts, 0), F.array_append(cuts, F.size(lines)), described
        )

    rolled = _let(
        F.transform(lines, lambda line: F.xxhash64(line)), _rolling_hash(window)
    )
    cuts = _let(_let(rolled, _local_minima(min_lines)), _enforce_min_spacing(min_lines))
    chunks = _let(cuts, between)
    return F.when(
        F.size(lines) >= min_lines, F.filter(chunks, lambda c: c["digest"].isNotNull())
    )


def _rolling_hash(window: int) -> Callable[[Column], Column]:
    """A cyclic polynomial: at each line, the XOR of the latest hashes, rotated by their age."""

    def at(hashes: Column, line: Column) -> Column:
        latest = [F.zeroifnull(F.get(hashes, line - age)) for age in range(window)]
        rotated = [
            F.shiftleft(value, age).bitwiseOR(F.shiftrightunsigned(value, 64 - age))
            for age, value in enumerate(latest)
        ]
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

    return lambda hashes: F.transform(hashes, lambda _, line: at(hashes, line))


def _local_minima(min_lines: int) -> Callable[[Column], Column]:
    """The lines that may start a later chunk: those after a minimum, away from both ends."""

    def starts_chunk(rolled: Column, line: Column) -> Column:
        steps = range(1 - min_lines, min_lines)
        around = [F.get(rolled, line - 1 + step) for step in steps if step]
        inside = line.between(min_lines, F.size(rolled) - min_lines)
        return inside & (F.get(rolled, line - 1) <= F.least(*around))

    return lambda rolled: F.filter(
        F.sequence(F.lit(1), F.size(rolled)), lambda line: starts_chunk(rolled, line)
    )


def _enforce_min_spacing(min_lines: int) -> Callable[[Column], Column]:
    """Minima closer than ``min_lines`` are tied. A stretch of them is cut every so many lines."""

    def cuts(minima: Column) -> Column:
        def outermost(step: int) -> Column:
            def apart(line: Column, place: Column) -> Column:
                return F.ifnull(
                    F.abs(F.get(minima, place + step) - line) >= min_lines, F.lit(True)
                )

            return F.filter(minima, apart)

        def through(first: Column, last: Column) -> Column:
            return F.sequence(first, last, F.lit(min_lines))

        return F.flatten(F.zip_with(outermost(-1), outermost(1), through))

    return cuts


def _join_line_range(lines: Column, first: Column, count: Column) -> Column:
    return F.array_join(F.slice(lines, first + 1, count), "\n")


def _group_chunks_by_document(chunks: DataFrame) -> DataFrame:
    extents = F.collect_set(F.struct("first_line", "n_lines"))
    return chunks.groupBy("doc").agg(F.sort_array(extents).alias("chunks"))


def _with_chunk_content(lines: Column) -> Column:
    return F.transform(
        "chunks",
        lambda c: c.withField(
            "content", _join_line_range(lines, c["first_line"], c["n_lines"])
        ),
    )


def _remove_chunks(lines: Column) -> Column:
    """The lines before, between and after the ``chunks``."""
    starts = F.array_prepend(
        F.transform("chunks", lambda c: c["first_line"] + c["n_lines"]), 0
    )
    ends = F.array_append(F.col("chunks.first_line"), F.size(lines))
    gaps = F.zip_with(
        starts, ends, lambda start, end: F.slice(lines, start + 1, end - start)
    )
    return F.array_join(F.flatten(gaps), "\n")
