"""Tokenisers.  Two different ones exist on purpose:

* lexicon tokens keep case and emoticons (scoring);
* cleaned tokens are lower-case letters only (the vocabulary classifier).
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Java's \s is exactly space, tab, line feed, vertical tab, form feed and
# carriage return; \p{Punct} is ASCII punctuation.
WHITESPACE_RUN = r"\s+"
# The same characters one by one.  Java looks such a list up in a table, which takes about a quarter
# of the time that it needs for the named classes.
_SPACE = r" \t\n\x0B\f\r"
_PUNCTUATION = r"""!"#$%&'()*+,\-./:;<=>?@\[\\\]\^_`{|}~"""
# A piece with ASCII punctuation at its ends and three or more characters between them (the group).
# Every part can match in one way only, so long pieces take linear time.
EDGE_PUNCTUATION = (rf"(?<![^{_SPACE}])[{_PUNCTUATION}]*+([^{_SPACE}{_PUNCTUATION}][^{_SPACE}]+[^{_SPACE}{_PUNCTUATION}])"
                    rf"[{_PUNCTUATION}]*+(?![^{_SPACE}])")
UPPER_LETTER = r"[\p{Lu}\p{Lt}]"
# A token with a cased letter but no lower-case one, and a token of any other kind.
UPPER_TOKEN = r"(?<!\S)[^\s\p{Ll}\p{Lu}\p{Lt}]*+[\p{Lu}\p{Lt}][^\s\p{Ll}]*+(?!\S)"
OTHER_TOKEN = r"(?<!\S)(?:[^\s\p{Lu}\p{Lt}]++(?!\S)|[^\s\p{Ll}]*+\p{Ll})"
URL = r"https?://\S*"
NOT_LOWER_LETTER_OR_SPACE = r"[^a-z\s]"


def pieces(text: Column) -> Column:
    """Split at runs of white space, dropping empty pieces."""
    return F.array_remove(F.split(text, WHITESPACE_RUN), "")


def strip_tokens(text: Column) -> Column:
    """Strip ASCII punctuation from both ends of each piece of the text, unless two or
    fewer characters would remain, in which case the piece stays whole (``:)``, ``ok!``).

    The whole text is rewritten at once: a function per piece would be interpreted.
    """
    return F.regexp_replace(F.coalesce(text, F.lit("")), EDGE_PUNCTUATION, "$1")


def is_upper(token: Column) -> Column:
    """At least one cased letter and no lower-case letter."""
    return token.rlike(UPPER_LETTER) & ~token.rlike(r"\p{Ll}")


def mixed_caps(text: Column) -> Column:
    """Some but not all tokens of the text are upper case.

    Most texts have no upper-case letter at all, which is soon seen.
    """
    return text.rlike(UPPER_LETTER) & text.rlike(UPPER_TOKEN) & text.rlike(OTHER_TOKEN)


def clean_tokens(text: Column) -> Column:
    """Lower-case, drop URLs, keep only a-z and white space, split.

    Other characters vanish without leaving a space, so ``well-made`` becomes
    ``wellmade`` and ``2nd`` becomes ``nd``.
    """
    lowered = F.lower(F.coalesce(text, F.lit("")))
    no_urls = F.regexp_replace(lowered, URL, "")
    letters = F.regexp_replace(no_urls, NOT_LOWER_LETTER_OR_SPACE, "")
    return F.filter(F.split(letters, WHITESPACE_RUN), lambda x: x != "")
