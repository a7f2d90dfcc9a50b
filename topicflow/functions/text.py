"""Column functions that clean captions and turn them into terms.

Every function maps a ``Column`` to a ``Column`` built only from Spark's
own expressions, so cleaning runs inside the JVM next to the scan with no
Python per row. The default ``ascii`` profile keeps the original job's
behaviour: lower-case, delete ASCII digits, then keep runs of ``a-z`` and
``_``; letters outside ASCII split words. The opt-in ``unicode`` profile
keeps runs of Unicode letters and combining marks instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII = "ascii"
UNICODE = "unicode"
PROFILES = (ASCII, UNICODE)

# Token patterns per profile, applied after lower-casing and digit removal.
TOKEN_PATTERNS = {
    ASCII: "[a-z_]+",
    UNICODE: "[\\p{L}\\p{M}_]+",
}

# Stop-word languages dropped by each profile.
PROFILE_STOP_LANGS = {
    ASCII: ("en",),
    UNICODE: ("en", "tr"),
}

# Anything but an ASCII word character or ASCII white space (space, tab,
# line feed, vertical tab, form feed, carriage return).
_NOT_ASCII_WORD_OR_SPACE = "[^A-Za-z0-9_ \\t\\n\\x0B\\f\\r]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def check_profile(profile: str) -> str:
    if profile not in PROFILES:
        raise ValueError(f"unknown token profile {profile!r}; expected one of {PROFILES}")
    return profile


def lower_text(c: Column | str) -> Column:
    """Locale-independent Unicode lower case (İ gives i and U+0307, final Σ gives ς)."""
    return F.lower(_col(c))


def strip_digits(c: Column | str) -> Column:
    """Delete the ASCII digits 0-9 without leaving a gap; other scripts' digits stay."""
    return F.regexp_replace(_col(c), "[0-9]", "")


def strip_symbols(c: Column | str) -> Column:
    """Replace each code point that is not an ASCII word character or space by one space."""
    return F.regexp_replace(_col(c), _NOT_ASCII_WORD_OR_SPACE, " ")


def tokens(c: Column | str, profile: str = ASCII) -> Column:
    """Ordered tokens of a caption, repeats kept; null stays null."""
    pattern = TOKEN_PATTERNS[check_profile(profile)]
    return F.regexp_extract_all(strip_digits(lower_text(c)), F.lit(pattern), 0)


def drop_stop_words(tokens_col: Column | str, words: Iterable[str],
                    ignore_case: bool = True) -> Column:
    """Remove tokens found in ``words``, keeping order and repeats.

    The list is inlined as a literal set, which Catalyst turns into a hash
    lookup, so removal costs one probe per token and needs no join. Tokens
    that are lower case already can skip the per-token lower-casing.
    """
    vocabulary = sorted({w.lower() for w in words})
    if not vocabulary:
        return _col(tokens_col)
    if ignore_case:
        return F.filter(_col(tokens_col), lambda t: ~F.lower(t).isin(vocabulary))
    return F.filter(_col(tokens_col), lambda t: ~t.isin(vocabulary))


def terms(c: Column | str, stop_words: Iterable[str], profile: str = ASCII) -> Column:
    """A caption's terms: its tokens without stop words (tokens are lower case already)."""
    return drop_stop_words(tokens(c, profile), stop_words, ignore_case=False)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline a projected column into every place that uses it,
    including inside per-element lambdas; binding through a one-element
    ``transform`` keeps an intermediate array computed once per row.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def term_bag(terms_col: Column | str) -> Column:
    """A term list as ``array<struct<term, count>>``, one entry per distinct term.

    Entries are sorted by term. The list is sorted and cut into runs, which
    is O(n log n) per row with no shuffle: each row's counts are computed
    where the row lives. A null list gives a null bag.
    """
    t = _col(terms_col)

    def with_sorted(s: Column) -> Column:
        n = F.size(s)
        starts = F.filter(
            F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
            lambda i: (i <= n)
            & ((i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1))))),
        )

        def with_starts(st: Column) -> Column:
            m = F.size(st)
            return F.transform(st, lambda start, j: F.struct(
                F.element_at(s, start).alias("term"),
                (F.when(j + 1 == m, n + 1).otherwise(F.element_at(st, j + 2)) - start)
                .cast("long").alias("count")))

        return _bind(starts, with_starts)

    return F.when(t.isNotNull(), _bind(F.sort_array(t), with_sorted))


def with_term_bag(df, terms_column: str, out: str = "bag"):
    """Add ``out`` = :func:`term_bag` of ``terms_column``."""
    return df.withColumn(out, term_bag(terms_column))
