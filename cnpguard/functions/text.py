"""Column functions for the text-encoded lists and codes of onboarding records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def clean_list(col: Column) -> Column:
    """Remove every '[', ']', '"' and space from bracketed list text."""
    return F.regexp_replace(col, r'[\[\]" ]', "")


def _piece(pieces: Column, i: int) -> Column:
    """Item ``i`` (0-based) of a split list; an absent piece or the text 'null' is missing."""
    p = F.get(pieces, i)
    return F.when(p == "null", F.lit(None)).otherwise(p)


def list_pair(col: Column, empty_is_missing: bool) -> tuple[Column, Column, Column]:
    """First item, second item (defaulting to the first) and whether they agree.

    Missing items are 'unknown'; agreement is '1', '0', or 'unknown' when both are
    unknown. With ``empty_is_missing`` an empty cleaned text counts as missing.
    """
    cleaned = clean_list(col)
    if empty_is_missing:
        cleaned = F.nullif(cleaned, F.lit(""))
    pieces = F.split(cleaned, ",")
    first = F.coalesce(_piece(pieces, 0), F.lit(UNKNOWN))
    second = F.coalesce(_piece(pieces, 1), first)
    match = (
        F.when((first == UNKNOWN) & (second == UNKNOWN), F.lit(UNKNOWN))
        .when(first == second, F.lit("1"))
        .otherwise(F.lit("0"))
    )
    return first, second, match


def list_head(col: Column) -> Column:
    """First item with only the brackets removed (quotes and spaces stay); null gives 'unknown'."""
    stripped = F.translate(col, "[]", "")
    return F.coalesce(F.get(F.split(stripped, ","), 0), F.lit(UNKNOWN))


def ordinal_code(col: Column, mapping: Mapping[str, int], fallback: int, null_as: str | None = UNKNOWN) -> Column:
    """Exact, case-sensitive lookup in a fixed code table; unseen values get ``fallback``."""
    value = F.coalesce(col, F.lit(null_as)) if null_as is not None else col
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return F.coalesce(F.try_element_at(table, value), F.lit(fallback)).cast("int")


def substring_flags(col: Column, needles: Sequence[str], names: Sequence[str], case_insensitive: bool) -> list[Column]:
    """One 0/1 column per needle: does the text contain it. Null text gives 0."""
    text = F.lower(col) if case_insensitive else col
    out = []
    for needle, name in zip(needles, names):
        probe = needle.lower() if case_insensitive else needle
        out.append(F.coalesce(text.contains(probe), F.lit(False)).cast("int").alias(name))
    return out


def snake(name: str) -> str:
    """Column-safe lower snake case of a label ('Home & Garden' -> 'home_garden')."""
    out = []
    for ch in name.lower():
        out.append(ch if ch.isalnum() else "_")
    return "_".join(filter(None, "".join(out).split("_")))
