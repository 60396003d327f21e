"""Column expressions for the three text normalisations the match rules use.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and work on plain columns as well as on lambda variables of
higher-order functions (``transform``, ``filter``, ``exists``, ``forall``).

* ``key``   - NULL to empty, lower-case, white-space runs to one space, trimmed.
              Used to join a term to its rule.
* ``text``  - NULL to empty, lower-case, every run outside ``a-z0-9`` to one
              space, *not* trimmed. Matching compares in this form.
* ``token`` - ``text`` trimmed. Rule phrases are stored in this form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex white space: space, tab, newline, vertical tab, form feed, return.
WHITESPACE_RUN = r"\s+"
NOT_ALNUM_RUN = r"[^a-z0-9]+"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(_c(col), r"^\s+|\s+$", "")


def collapse_ws(col: Column | str) -> Column:
    """Make each white-space run one space."""
    return F.regexp_replace(_c(col), WHITESPACE_RUN, " ")


def key_norm(col: Column | str) -> Column:
    """Join key of a term: NULL to empty, lower-case, white space collapsed and trimmed."""
    return F.trim(collapse_ws(F.lower(F.coalesce(_c(col), F.lit("")))))


def loose_norm(col: Column | str) -> Column:
    """Coverage-audit form of a term: lower-case, white space collapsed, NOT trimmed."""
    return collapse_ws(F.lower(_c(col)))


def text_norm(col: Column | str) -> Column:
    """Match form: NULL to empty, lower-case, runs outside a-z0-9 to one space, untrimmed."""
    return F.regexp_replace(F.lower(F.coalesce(_c(col), F.lit(""))), NOT_ALNUM_RUN, " ")


def token_norm(col: Column | str) -> Column:
    """Rule phrase form: ``text_norm`` with its edge spaces removed."""
    return F.trim(text_norm(col))


def token_list(col: Column | str) -> Column:
    """Normalise every element of a string array to a token and drop empty ones.

    Order and repeats are kept; a NULL array gives an empty array.
    """
    arr = F.coalesce(_c(col), F.array().cast("array<string>"))
    return F.filter(F.transform(arr, token_norm), lambda t: t != "")


def split_terms(col: Column | str) -> Column:
    """Match tokens of a search term: its text form split on spaces, empties dropped."""
    return F.filter(F.split(text_norm(col), " "), lambda t: t != "")


def split_categories(col: Column | str) -> Column:
    """Labels of a comma-joined category string.

    Parts blank after trimming are dropped; each part is trimmed, then put in
    text form (not trimmed again), so ``" & Crafts"`` gives ``" crafts"``.
    Order and duplicates are kept; NULL gives an empty array.
    """
    parts = F.split(F.coalesce(_c(col), F.lit("")), ",")
    kept = F.filter(parts, lambda p: strip_ws(p) != "")
    return F.transform(kept, lambda p: text_norm(strip_ws(p)))


def strip_pattern(tokens: Column | str) -> Column:
    """Regex that finds any of the strip phrases as whole words.

    A phrase matches after the start or a white-space character and before a
    white-space character or the end; inner spaces match any white-space run.
    Alternatives are tried in list order. Tokens are already in token form
    (only ``a-z``, ``0-9`` and single spaces), so they need no escaping.
    NULL when there is nothing to strip.
    """
    toks = _c(tokens)
    body = F.array_join(F.transform(toks, lambda t: F.regexp_replace(t, " ", r"\\s+")), "|")
    return F.when(F.size(toks) > 0, F.concat(F.lit(r"(^|\s)("), body, F.lit(r")(\s|$)")))


def strip_phrases(text: Column | str, pattern: Column | str) -> Column:
    """Remove every phrase match (boundaries included) and collapse white space.

    A NULL pattern means nothing to strip. The result is not trimmed.
    """
    t, p = _c(text), _c(pattern)
    stripped = F.when(p.isNull(), t).otherwise(F.regexp_replace(t, p, " "))
    return collapse_ws(stripped)


def any_substring(arr: Column | str, text: Column | str) -> Column:
    """True when some element of ``arr`` occurs in ``text`` (false for an empty array)."""
    t = _c(text)
    return F.exists(_c(arr), lambda x: t.contains(x))


def all_substrings(arr: Column | str, text: Column | str) -> Column:
    """True when every element of ``arr`` occurs in ``text`` (true for an empty array)."""
    t = _c(text)
    return F.forall(_c(arr), lambda x: t.contains(x))


def temperature_class(col: Column | str) -> Column:
    """FROZEN, REFRIGERATED or AMBIENT by the first substring hit in that order, else NULL."""
    t = token_norm(col)
    return (
        F.when(t.contains("frozen"), F.lit("FROZEN"))
        .when(t.contains("refriger"), F.lit("REFRIGERATED"))
        .when(t.contains("ambient"), F.lit("AMBIENT"))
    )


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    days = F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)
