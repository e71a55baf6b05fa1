"""Parsing a recording body into numbers.

A body is a run of comma-separated decimal numbers.  Before splitting, trailing
white space and then one trailing comma are dropped, so ``1,2,3,\\r\\n`` holds
three numbers.  An empty remainder has no tokens at all.  Each token is trimmed
and read as a decimal number: ``nan`` and ``inf`` (any case, optional sign) give
NaN and infinity; any other non-number (``ERR``, ``n/a``, ``-``, ``1.2.3``, an
empty token) gives NULL and keeps its position.

Everything here is a JVM-side column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a token.
WHITESPACE = " \t\r\n\f\u000b"

# Characters a plain decimal number may contain.  Java's parser, which the cast
# uses, also accepts forms such as '1d' or '0x1p3'; the check below keeps only
# tokens made of these characters before casting.
DECIMAL_CHARS = "0123456789.eE+-"

# Tokens read as special floating-point values, compared in lower case.
NAN_TOKENS = ("nan", "+nan", "-nan")
POS_INF_TOKENS = ("inf", "+inf")
NEG_INF_TOKENS = ("-inf",)


def stripped_body(body: Column) -> Column:
    """The body without trailing white space and without one trailing comma after it."""
    return F.regexp_replace(F.regexp_replace(body, r"\s+$", ""), r",$", "")


def tokens_of_stripped(s: Column) -> Column:
    """Trimmed string tokens of an already stripped body; empty when it is empty."""
    return F.when(s == "", F.array().cast("array<string>")).otherwise(
        F.transform(F.split(s, ",", -1), lambda t: F.btrim(t, F.lit(WHITESPACE)))
    )


def body_tokens(body: Column) -> Column:
    """Trimmed string tokens of a body; an empty array when nothing is left.

    For large bodies prefer :func:`with_tokens`, which strips the body once.
    """
    return tokens_of_stripped(stripped_body(body))


def with_tokens(df, body_col: str = "body", out_col: str = "tokens"):
    """Add the body's tokens as ``out_col``, stripping the body only once.

    The stripped body is its own projection; Catalyst keeps it separate because
    the token expression reads it twice.
    """
    tmp = f"__{out_col}_stripped"
    return (
        df.withColumn(tmp, stripped_body(F.col(body_col)))
        .withColumn(out_col, tokens_of_stripped(F.col(tmp)))
        .drop(tmp)
    )


def token_value(token: Column) -> Column:
    """Read one trimmed token as a double; NULL when it is not a number."""
    plain = F.translate(token, DECIMAL_CHARS, "") == ""
    lower = F.lower(token)
    return (
        F.when(plain & (token != ""), token.try_cast("double"))
        .when(lower.isin(*NAN_TOKENS), F.lit(float("nan")))
        .when(lower.isin(*POS_INF_TOKENS), F.lit(float("inf")))
        .when(lower.isin(*NEG_INF_TOKENS), F.lit(float("-inf")))
    )


def parse_tokens(tokens: Column) -> Column:
    """array<string> of tokens to array<double>, bad tokens as NULL elements."""
    return F.transform(tokens, token_value)


def parse_body(body: Column) -> Column:
    """A body as array<double>, bad tokens as NULL elements."""
    return parse_tokens(body_tokens(body))


def is_finite(v: Column) -> Column:
    """True for a value that is neither NULL, NaN nor infinite."""
    return v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))


def is_valid_signal(samples: Column) -> Column:
    """A signal is usable when it is non-empty and every element is finite.

    NULL samples (for instance an ambiguous key) are not valid.
    """
    return F.coalesce(
        (F.size(samples) > 0) & F.forall(samples, is_finite), F.lit(False)
    )


def count_bad(values: Column) -> Column:
    """Number of elements that are not finite numbers."""
    return F.size(F.filter(values, lambda v: ~is_finite(v)))
