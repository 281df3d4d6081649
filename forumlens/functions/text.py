"""Clause-aware n-gram features as native Spark column expressions.

The tokenizer runs entirely inside the JVM: a few regular-expression passes
over the whole text, then array functions that cut clauses and build
n-grams.  No Python worker is involved, so it scales with the executors.

Rules, in order:

1. lowercase (Unicode) and split on runs of space, tab and newline; carriage
   returns and no-break spaces stay inside tokens;
2. in each token, delete a URL from its start to the end of the token;
3. strip the 31 ASCII punctuation characters other than ``%`` from both ends
   of every token; tokens left empty vanish and end nothing;
4. a token whose stripped trailing run held any of ``. ! ? , ; :`` ends its
   clause (a newline does not);
5. unigrams are all tokens in order, bigrams and trigrams join adjacent
   tokens of one clause with ``_``; the feature list is unigrams, then
   bigrams, then trigrams, repeats kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation without '%': the characters stripped from token ends.
PUNCTUATION = "!\"#$&'()*+,-./:;<=>?@[\\]^_`{|}~"

# Trailing punctuation that ends a clause.
CLAUSE_END = ".!?,;:"

# The same 31 characters as a Java regex character class.
_PUNCT_CLASS = r"""[!"#$&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""

# Whitespace that separates tokens.
SEPARATORS = "[ \n\t]+"

# A URL starts at a word boundary with http:// or https://, with www, up to
# three digits and a dot, or with a host-like run, a dot, two to four letters
# and a slash; it takes the rest of its token.  (?U) makes \b and \d Unicode.
# The lookahead only saves time: it rejects a long dotted run in one pass.
URL_PATTERN = (
    r"(?U)\b(?:https?://|www\d{0,3}[.]"
    r"|(?=[a-z0-9.\-]*+/(?<=[.][a-z]{2,4}/))[a-z0-9.\-]+[.][a-z]{2,4}/)[^ \n\t]*"
)

# These patterns begin with the character they look for, so that all other positions fail at once.
# Leading punctuation of a token, with the space before it.
_LEADING = " " + _PUNCT_CLASS + "+"
# Any trailing punctuation run.  It is taken whole or not at all, so that a long
# run within a token costs one pass.
_TRAILING = _PUNCT_CLASS + "(?<!" + _PUNCT_CLASS * 2 + ")" + _PUNCT_CLASS + "*+(?![^ ])"
# A trailing run that holds a clause-ending mark.
_TRAILING_END = (
    "(?=" + _PUNCT_CLASS + ")(?<!" + _PUNCT_CLASS + ")(?=" + _PUNCT_CLASS + "++(?![^ ]))"
    "(?:(?![.!?,;:])" + _PUNCT_CLASS + ")*+[.!?,;:]" + _PUNCT_CLASS + "*+"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(text: Column | str) -> Column:
    """Lowercased text split into raw tokens; NULL or blank text gives []."""
    return F.array_remove(F.split(F.lower(F.coalesce(_col(text), F.lit(""))), SEPARATORS), "")


def strip_urls(text: Column | str) -> Column:
    """Lowercased text with every URL removed up to the end of its token; NULL stays NULL.

    Every URL holds a slash or ``www``; texts with neither, most of all, are not searched.
    """
    t = F.lower(_col(text))
    return F.when(t.contains("/") | t.contains("www"), F.regexp_replace(t, URL_PATTERN, "")).otherwise(t)


def _marked(text: Column | str) -> Column:
    """Cleaned text: cores separated by spaces, a newline after each clause end."""
    t = strip_urls(F.coalesce(_col(text), F.lit("")))
    t = F.concat(F.lit(" "), F.translate(t, "\n\t", "  "))
    t = F.regexp_replace(t, _LEADING, " ")
    t = F.regexp_replace(t, _TRAILING_END, "\n")
    return F.regexp_replace(t, _TRAILING, "")


def _words(s: Column) -> Column:
    return F.array_remove(F.split(s, " "), "")


def trim_punctuation(text: Column | str) -> Column:
    """Tokens after URL removal with edge punctuation stripped, empty ones dropped."""
    return _words(F.translate(_marked(text), "\n", " "))


def split_clauses(text: Column | str) -> Column:
    """array<array<string>>: the cleaned tokens grouped into non-empty clauses."""
    clauses = F.transform(F.split(_marked(text), "\n"), _words)
    return F.array_remove(clauses, F.array().cast("array<string>"))


def unigrams(clauses: Column | str) -> Column:
    """Every token of every clause, in text order."""
    return F.flatten(_col(clauses))


def _bigrams_of(c: Column) -> Column:
    return F.transform(F.slice(c, 1, F.size(c) - 1), lambda x, i: F.concat(x, F.lit("_"), c[i + 1]))


def _trigrams_of(c: Column) -> Column:
    return F.transform(
        F.slice(c, 1, F.greatest(F.size(c) - 2, F.lit(0))),
        lambda x, i: F.concat(x, F.lit("_"), c[i + 1], F.lit("_"), c[i + 2]),
    )


def bigrams(clauses: Column | str) -> Column:
    """Adjacent token pairs inside one clause, joined by an underscore."""
    return F.flatten(F.transform(_col(clauses), _bigrams_of))


def trigrams(clauses: Column | str) -> Column:
    """Adjacent token triples inside one clause, joined by underscores."""
    return F.flatten(F.transform(_col(clauses), _trigrams_of))


def ngrams_from_clauses(clauses: Column | str, orders: tuple[int, ...] = (1, 2, 3)) -> Column:
    """Concatenate the requested n-gram orders (1, 2, 3), in that order."""
    builders = {1: unigrams, 2: bigrams, 3: trigrams}
    unknown = set(orders) - set(builders)
    if unknown:
        raise ValueError(f"unsupported n-gram orders: {sorted(unknown)}")
    parts = [builders[n](clauses) for n in orders]
    return parts[0] if len(parts) == 1 else F.concat(*parts)


def text_features(text: Column | str, orders: tuple[int, ...] = (1, 2, 3)) -> Column:
    """The feature list of a text: unigrams, then bigrams, then trigrams.

    Callers that need the result more than once should materialise it in its
    own projection (``withColumn``) so that the optimizer does not copy the
    tokenizer into several expressions.
    """
    return ngrams_from_clauses(split_clauses(text), orders)


def with_grams(df, text_col: str = "body", out_col: str = "grams", orders: tuple[int, ...] = (1, 2, 3)):
    """Add ``out_col`` with the n-grams of ``text_col``, building clauses in their own projection."""
    tmp = "__clauses"
    return df.withColumn(tmp, split_clauses(text_col)).withColumn(out_col, ngrams_from_clauses(tmp, orders)).drop(tmp)
