"""Timestamp parsing for strings in mixed date formats.

There are two approaches. The reports *parse*: a string must be a valid timestamp in one of
`DATE_FORMATS`. The stored table *reformats*: a string in a known fixed-width format is rearranged
into ISO order without validation. Results have no time zone and ignore the session time zone.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    octet_length,
    regexp_replace,
    rtrim,
    substring,
    when,
)

from ticketloom.functions.rounding import RoundingMode, rounded_ratio

# Formats accepted by the reports, in priority order. A single letter matches one or two digits.
DATE_FORMATS = (
    "yyyy-M-d H:m:s",
    "d/M/yyyy H:m",
    "M-d-yyyy",
    "yyyy/M/d H:m",
    "yyyy-M-d",
    "d/M/yyyy",
)

# Fixed-width formats for the stored table, in priority order. Each letter matches any character.
ISO_FORMAT = "yyyy-MM-dd HH:mm:ss"
OPENED_AT_FORMATS = (
    ISO_FORMAT,
    "dd/MM/yyyy HH:mm",
    "MM-dd-yyyy",
    "yyyy/MM/dd HH:mm",
    "yyyy-MM-dd",
)
RESOLVED_AT_FORMATS = ("dd-MM-yyyy HH:mm",)

SECONDS_PER_HOUR = 3600

_FIELD_PATTERN = re.compile("y+|M+|d+|H+|m+|s+")
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_ISO_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d)?)? *\z"


def _format_to_regex(layout: str) -> str:
    """Convert a date format to an anchored regex with one capture group per field."""

    def field_to_regex(field: re.Match) -> str:
        return (
            f"({_YEAR_PATTERN})"
            if field[0] == "yyyy"
            else rf"(\d{{{len(field[0])},2}})"
        )

    parts = (
        _FIELD_PATTERN.sub(field_to_regex, re.escape(part)) for part in layout.split()
    )
    return r"\A" + r"\p{IsWhite_Space}++".join(parts) + r"\z"


def _reformat_fixed_width(text: Column, source_fmt: str, target_fmt: str) -> Column:
    """Rearrange a fixed-width string into `target_fmt`, filling missing fields with 00.

    Tokens that are adjacent in both formats, such as `HH:mm`, are copied as one substring.
    """
    if source_fmt == target_fmt:
        return text
    target_fmt = _FIELD_PATTERN.sub(
        lambda field: field[0] if field[0] in source_fmt else "00", target_fmt
    )
    runs: list[str] = []
    for token in re.findall(r"[a-zA-Z]+|[^a-zA-Z]+", target_fmt):
        if runs and runs[-1] + token in source_fmt:
            runs[-1] += token
        else:
            runs.append(token)
    return concat(
        *(
            (
                substring(text, source_fmt.index(run) + 1, len(run))
                if _FIELD_PATTERN.search(run)
                else lit(run)
            )
            for run in runs
        )
    )


def _fixed_width_to_iso(text: Column, layout: str) -> Column:
    """Convert one format to ISO order. Fast path for zero-padded fields and single spaces."""
    padded_fmt = _FIELD_PATTERN.sub(
        lambda field: field[0].ljust(2, field[0][0]), layout
    )
    pattern = _FIELD_PATTERN.sub(
        lambda field: _YEAR_PATTERN if field[0] == "yyyy" else r"\d\d",
        re.escape(padded_fmt),
    )
    end = max(
        field.end()
        for field in _FIELD_PATTERN.finditer(ISO_FORMAT)
        if field[0] in padded_fmt
    )
    is_match = (octet_length(text) == len(padded_fmt)) & text.rlike(rf"\A{pattern}")
    return when(is_match, _reformat_fixed_width(text, padded_fmt, ISO_FORMAT[:end]))


def _variable_width_to_iso(text: Column, layouts: Sequence[str]) -> Column:
    """Convert to ISO order. Fallback that also handles one-digit fields and repeated whitespace.

    Each field concatenates its capture groups from all formats; only the matching one is non-empty.
    """
    pattern = r"\A(?:" + "|".join(map(_format_to_regex, layouts)) + ")"
    letters = [field[0] for field in _FIELD_PATTERN.findall(" ".join(layouts))]

    def build_group_refs(field: re.Match) -> str:
        return "".join(
            f"${n}" for n, letter in enumerate(letters, 1) if letter == field[0][0]
        )

    iso_text = regexp_replace(
        text, pattern, _FIELD_PATTERN.sub(build_group_refs, ISO_FORMAT)
    )
    return when(text.rlike(pattern), rtrim(iso_text, lit(" :")))


def _group_disjoint_formats(layouts: Sequence[str]) -> list[list[str]]:
    """Group formats, in order, so that a string matches at most one format per group."""
    groups: dict[int, list[str]] = {}
    signatures = [re.sub("[MdHms]+", "n", layout) for layout in layouts]
    for i, layout in enumerate(layouts):
        groups.setdefault(signatures[:i].count(signatures[i]), []).append(layout)
    return list(groups.values())


def parse_time(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a string with the first format that yields a valid timestamp, or return null.

    Calling Spark's parser once per format would throw a JVM exception on every miss. Instead, a
    regex selects the format, the fields are put in ISO order, and the result is cast once. Only
    ambiguous formats, such as month-first listed after day-first, need an additional cast.
    """

    def parse_group(group: Sequence[str]) -> Column:
        fast_paths = [_fixed_width_to_iso(text, layout) for layout in group]
        return coalesce(*fast_paths, _variable_width_to_iso(text, group)).try_cast(
            "timestamp_ntz"
        )

    return coalesce(*map(parse_group, _group_disjoint_formats(layouts)))


def detect_date_format(text: Column, layouts: Sequence[str] = DATE_FORMATS) -> Column:
    """Return the first matching format, without checking that the timestamp is valid."""
    return coalesce(*(when(text.rlike(_format_to_regex(fmt)), fmt) for fmt in layouts))


def rewrite_as_iso(text: Column, formats: Sequence[str]) -> Column:
    """Reformat a string as `ISO_FORMAT`, or return null if it matches none of `formats`."""
    return coalesce(
        *(
            when(
                text.like(re.sub("[yMdHms]", "_", fmt)),
                _reformat_fixed_width(text, fmt, ISO_FORMAT),
            )
            for fmt in formats
        )
    )


def read_iso(text: Column) -> Column:
    """Parse a zero-padded ISO date with an optional `HH:mm[:ss]` time; null if invalid."""
    return when(text.rlike(_ISO_PATTERN), text).try_cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole wall-clock seconds from `start` to `end`, negative if `end` is earlier."""
    return (end - start).cast("long")


def epoch_seconds(timestamp: Column) -> Column:
    """Return whole wall-clock seconds since 1970-01-01."""
    return seconds_between(lit("1970-01-01").cast("timestamp_ntz"), timestamp)


def hours_between(start: Column, end: Column, mode: RoundingMode) -> Column:
    """Return hours from `start` to `end`, rounded to two decimals; negative if `end` is earlier."""
    return rounded_ratio(
        seconds_between(start, end), lit(SECONDS_PER_HOUR), mode, places=2
    )
