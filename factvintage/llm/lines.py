"""Deduplicate runs of lines using winnowing (Schleimer, Wilkerson and Aiken, 2003).

A run of lines is *eligible* if it meets the minimum line or character count. A window is the
shortest eligible run starting at a given line, and its minimum line hash is a fingerprint. All
copies of an eligible run contain the same window and therefore share a fingerprint. Repeated
fingerprints are extended in both directions to verify which surrounding runs are duplicates. Each
occurrence of a run is compared only with the earliest one, which avoids pairwise comparisons.

The fingerprint join carries only positions. The lines around a match are looked up afterwards in
a per-document array of hashes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from factvintage.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    flag_later_duplicates,
    join_with_skew_handling,
    let,
    materialize,
    with_fields,
)

_KEY = list(DOCUMENT_KEY)
_WHITESPACE_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 3, min_chars: int = 100, report: bool = True
) -> DataFrame:
    """Remove duplicate runs of at least ``min_lines`` lines or ``min_chars`` characters.

    Occurrences are ordered by document id, then by line number. The first occurrence of a line is
    always kept, and a short line is removed only as part of a longer duplicate run. Comparison
    ignores leading and trailing whitespace and skips blank lines, which are removed only inside a
    duplicate run. With ``min_lines=1``, every later duplicate line is removed regardless of length.

    Returns every row with its ``text`` deduplicated. With ``report``, also adds ``n_lines`` and
    the zero-based ``removed_lines``. Null text stays null and has no lines; other text may become
    empty. Null ids sort last. Rows that share an id are ordered by text hash, and rows with the
    same id and text are treated as one document and get the same result.
    """
    if min_lines < 1:
        raise ValueError("min_lines must be at least 1")
    hashed_docs = materialize(hash_lines(docs))
    matches = _find_repeated_fingerprints(
        hashed_docs, materialize(winnow(hashed_docs, min_lines, min_chars)), min_lines
    )
    runs = matches.select(*_KEY, inline(_candidate_runs(min_lines, min_chars)))
    duplicate_runs = flag_later_duplicates(
        runs, ["digest", "check"], [*_KEY, "first"]
    ).filter("is_later")
    duplicate_lines = duplicate_runs.select(
        *_KEY, explode(sequence("first", "last")).alias("number")
    )
    removed_by_doc = duplicate_lines.groupBy(*_KEY).agg(
        sort_array(collect_set("number")).alias("removed")
    )
    rows = docs.select(*document_key(), struct("*").alias("row")).join(
        removed_by_doc, _KEY, "left"
    )
    text = when(col("removed").isNull(), col("row.text")).otherwise(_remaining_text())
    output_fields = {"text": text}
    if report:
        n_lines = coalesce(array_size(split("row.text", "\n")), lit(0))
        output_fields["n_lines"] = n_lines.cast("long")
        output_fields["removed_lines"] = coalesce("removed", array().cast("array<int>"))
    return rows.select(with_fields("row", output_fields)).select("row.*")


def hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's key and the hashes, numbers and lengths of its non-blank ``lines``."""

    def build_line_struct(text: Column, line_number: Column) -> Column:
        return struct(
            xxhash64(text).alias("hash"),
            line_number.alias("number"),
            F.hash(text).alias("check"),
            F.length(text).alias("chars"),
        )

    trimmed_lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    lines = F.filter(
        transform(trimmed_lines, build_line_struct), lambda line: line["chars"] > 0
    )
    return docs.select(*document_key(), lines.alias("lines"))


def winnow(hashed_docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the ``fingerprint`` and ``place`` (index in ``lines``) of each window's minimum."""
    positions = transform("lines", lambda _, position: position)
    line = col("around")[min_lines - 1]
    minima = [
        _window_minimum(start, min_lines, min_chars) for start in range(min_lines)
    ]
    return (
        _get_line_context(hashed_docs, positions, min_lines)
        .filter(line["number"].isin(*(minimum["number"] for minimum in minima)))
        .select(*_KEY, "place", line["hash"].alias("fingerprint"))
    )


def _find_repeated_fingerprints(
    hashed_docs: DataFrame, fingerprints: DataFrame, min_lines: int
) -> DataFrame:
    """Return the context lines of every fingerprint that occurs more than once."""
    counts = fingerprints.groupBy("fingerprint").agg(count("*").alias("n_rows"))
    repeated = join_with_skew_handling(
        fingerprints, materialize(counts.filter("n_rows > 1")), ["fingerprint"]
    )
    positions = repeated.groupBy(*_KEY).agg(collect_set("place").alias("places"))
    return _get_line_context(
        hashed_docs.dropDuplicates(_KEY).join(positions, _KEY), col("places"), min_lines
    )


def _get_line_context(
    hashed_docs: DataFrame, positions: Column, min_lines: int
) -> DataFrame:
    """Return one row per position with its context in ``around``, null-padded at document bounds."""

    def get_context(position: Column) -> Column:
        offsets = range(1 - min_lines, _max_run_length(min_lines))
        context_lines = (get("lines", position + offset) for offset in offsets)
        return struct(position.alias("place"), array(*context_lines).alias("around"))

    return hashed_docs.select(*_KEY, inline(transform(positions, get_context)))


def _max_run_length(min_lines: int) -> int:
    """Return the maximum run length: at least two lines, to cover the blank lines between them."""
    return max(min_lines, 2)


def _run(start: int, length: int) -> list[Column]:
    return [col("around")[position] for position in range(start, start + length)]


def _meets_min_length(run: list[Column], min_lines: int, min_chars: int) -> Column:
    """Check if a run meets ``min_lines`` or ``min_chars``; null if it extends past the document."""
    return sum(line["chars"] for line in run) >= (
        0 if len(run) >= min_lines else min_chars
    )


def _window_minimum(start: int, min_lines: int, min_chars: int) -> Column:
    """Return the minimum-hash line of the window at ``start``, preferring the earliest on ties."""
    runs = (_run(start, length) for length in range(1, min_lines + 1))
    return coalesce(
        *(
            when(_meets_min_length(run, min_lines, min_chars), array_min(array(*run)))
            for run in runs
        )
    )


def _candidate_runs(min_lines: int, min_chars: int) -> Column:
    """Return eligible runs containing a fingerprint, except unions of two overlapping eligible runs.

    Every longer duplicate, including its interior blank lines, is a union of the returned runs.
    """
    fingerprint_index = min_lines - 1
    runs = [
        _run(fingerprint_index - n_preceding, length)
        for length in range(1, _max_run_length(min_lines) + 1)
        for n_preceding in range(min(length, min_lines))
    ]

    def build_run_struct(run: list[Column]) -> Column:
        return struct(
            xxhash64(*(line["hash"] for line in run)).alias("digest"),
            F.hash(*(line["check"] for line in run)).alias("check"),
            run[0]["number"].alias("first"),
            run[-1]["number"].alias("last"),
        )

    def is_candidate(run: list[Column]) -> Column:
        is_eligible = _meets_min_length(run, min_lines, min_chars)
        if len(run) <= 2:
            return is_eligible
        prefix_eligible, suffix_eligible = (
            _meets_min_length(subrun, min_lines, min_chars)
            for subrun in (run[:-1], run[1:])
        )
        return is_eligible & ~(prefix_eligible & suffix_eligible)

    return array_compact(
        array(*(when(is_candidate(run), build_run_struct(run)) for run in runs))
    )


def _remaining_text() -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), array_size(lines) - 1), "removed"
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return let(split("row.text", "\n"), join_remaining_lines)
