"""Split a message into unquoted text and nested quotes, and convert both to hashed passages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only a line feed ends a line. A quoted line begins with one ">" for each level.
_QUOTE_MARKER_PATTERN = r"^[ \t]*+>[> \t]*+"
_QUOTED_LINE_PATTERN = rf"(?md){_QUOTE_MARKER_PATTERN}.*+"
# An attribution line such as "On Monday, Kim wrote:" belongs to the quote that follows it.
_ATTRIBUTION_PATTERN = r"(?md)^(?=.*:[ \t\r]*+\n\s*+>).*\b(?:wrote|writes|said|schrieb|a écrit|escribi).*+\n"
_SENTENCE_END_PATTERN = r"(?<=[.!?])\s++|(?<=[。！？])"


def strip_quotes(text: Column | str) -> Column:
    """Remove quoted lines and their attribution lines from the text."""
    without_attributions = F.regexp_replace(text, _ATTRIBUTION_PATTERN, "")
    return F.btrim(
        F.regexp_replace(without_attributions, rf"{_QUOTED_LINE_PATTERN}\n?", ""),
        F.lit(" \t\r\n"),
    )


def extract_quoted_passages(text: Column | str) -> Column:
    """Return the quoted passages grouped by quote level, outermost first."""

    def parse_line(line: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(line, _QUOTE_MARKER_PATTERN, 0), F.lit(">")
        )
        return F.struct(
            level.alias("level"),
            F.regexp_replace(line, _QUOTE_MARKER_PATTERN, "").alias("text"),
        )

    def group_by_level(lines: Column) -> Column:
        def get_level_text(level: Column) -> Column:
            return F.array_join(
                F.filter(lines, lambda line: line["level"] == level)["text"], "\n"
            )

        return F.transform(
            F.transform(F.array_sort(F.array_distinct(lines["level"])), get_level_text),
            passages,
        )

    lines = F.transform(
        F.regexp_extract_all(text, F.lit(_QUOTED_LINE_PATTERN), 0), parse_line
    )
    # Wrap the lines in a single-element array so they are parsed once rather than once per level.
    return F.transform(F.array(lines), group_by_level)[0]


def passages(text: Column) -> Column:
    """Return the hash and length of each distinct line and sentence, ignoring case, whitespace and punctuation.

    Line hashes match truncated quotes; sentence hashes match rewrapped quotes.
    """
    parts = F.array_union(F.split(text, "\n"), F.split(text, _SENTENCE_END_PATTERN))
    normalised = F.transform(
        parts, lambda part: F.lower(F.regexp_replace(part, r"[^\p{L}\p{N}]++", ""))
    )
    distinct = F.array_remove(F.array_distinct(normalised), "")
    return F.transform(
        distinct,
        lambda part: F.struct(
            F.xxhash64(part).alias("passage"), F.length(part).alias("size")
        ),
    )
