"""Scalar column expressions: ids, timestamps as text, e-mail, empty and null lists.

All of them are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_HEX32 = "[0-9a-fA-F]{32}"
_HEX_DASHED = "[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"
_UUID_BODY = f"(?:{_HEX32}|{_HEX_DASHED})"
# Accepted UUID spellings: bare, in braces, or with a urn:uuid: prefix.
UUID_TEXT = f"^(?:{_UUID_BODY}|\\{{{_UUID_BODY}\\}}|urn:uuid:{_UUID_BODY})\\z"
CANONICAL_UUID = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_canonical_uuid(c: Column | str) -> Column:
    """True when the text is already a lower-case hyphenated UUID (null stays null)."""
    return _col(c).rlike(CANONICAL_UUID)


def canonical_uuid(c: Column | str) -> Column:
    """Parse UUID text into its canonical lower-case 8-4-4-4-12 form; null when it is not one.

    The raw text is taken exactly (no trimming). Canonical input comes back unchanged.
    """
    raw = _col(c)
    hexes = F.lower(F.regexp_replace(F.regexp_replace(raw, "^urn:uuid:", ""), "[{}-]", ""))
    dashed = F.concat_ws("-", F.substring(hexes, 1, 8), F.substring(hexes, 9, 4),
                         F.substring(hexes, 13, 4), F.substring(hexes, 17, 4),
                         F.substring(hexes, 21, 12))
    return F.when(raw.rlike(UUID_TEXT), dashed)


def derived_uuid(*parts: Column | str) -> Column:
    """A UUID (version 8) that follows from the texts ``parts``, the same in every run."""
    digest = F.sha2(F.to_json(F.array(*[_col(p) for p in parts])), 256)
    return canonical_uuid(F.concat(F.substring(digest, 1, 12), F.lit("8"),
                                   F.substring(digest, 14, 3), F.lit("a"),
                                   F.substring(digest, 18, 15)))


def timestamp_text(c: Column | str) -> Column:
    """A timestamp as PostgreSQL prints it in UTC: ``2021-06-16 20:14:09.22+00``.

    The fraction keeps microseconds without trailing zeros and disappears when zero.
    """
    # A timestamp without zone prints as it is, whatever the session zone does that day.
    since_epoch = F.make_dt_interval(secs=(F.unix_micros(_col(c)) / 1_000_000).cast("decimal(18,6)"))
    utc = F.lit("1970-01-01").cast("timestamp_ntz") + since_epoch
    return F.concat(utc.cast("string"), F.lit("+00"))


def normalize_email(c: Column | str) -> Column:
    """Normalize an account e-mail: empty gives null; with an ``@`` the text is trimmed and the
    part after the last ``@`` lower-cased; without one the text is returned unchanged."""
    raw = _col(c)
    trimmed = F.regexp_replace(raw, "(?U)^\\s+|\\s+\\z", "")
    local = F.regexp_extract(trimmed, "(?s)^(.*)@[^@]*\\z", 1)
    domain = F.regexp_extract(trimmed, "(?s)@([^@]*)\\z", 1)
    return (F.when(raw == "", F.lit(None).cast("string"))
            .when(raw.contains("@"), F.concat(local, F.lit("@"), F.lower(domain)))
            .otherwise(raw))


def null_to_empty(c: Column | str, element_type: T.DataType) -> Column:
    """A missing aggregate becomes an empty list of ``element_type``."""
    return F.coalesce(_col(c), F.array().cast(T.ArrayType(element_type)))


def empty_to_null(c: Column | str) -> Column:
    """An empty list is stored as null (person lists of an index action)."""
    col = _col(c)
    return F.when(F.size(col) > 0, col)


def search_terms(c: Column | str, split_commas: bool) -> Column:
    """Split a search text into terms, as the catalogue API (``split_commas=True``) and the
    admin (``False``) do.

    White space separates terms; a double-quoted section keeps its spaces and a term that is
    wholly quoted loses its quotes. In the API commas outside quotes separate terms too. A null
    text gives no terms.
    """
    text = F.coalesce(_col(c), F.lit(""))

    def quoted(t: Column) -> Column:
        return (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')

    def unquote(t: Column) -> Column:
        return F.when(quoted(t), F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)

    part = '[^\\s"]*(?:"[^"]*"[^\\s"]*)+|\\S+'
    if split_commas:
        # A phrase ends at its quote if white space, a comma or the end follows.
        part = '"[^"]*"(?=[\\s,]|\\z)|[^\\s,"]*(?:"[^"]*"[^\\s,"]*)+|[^\\s,]+'
    return F.transform(F.regexp_extract_all(text, F.lit("(?U)" + part), 0), unquote)


def contains_ci(haystack: Column, needle: Column) -> Column:
    """Case-insensitive substring test by Unicode upper case; ``%`` and ``_`` are literal."""
    return F.upper(haystack).contains(F.upper(needle))
