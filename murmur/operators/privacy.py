"""Comments without personal data: pseudonyms for authors, no user names in texts."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from murmur.functions.text import DELIMITERS
from murmur.operators.payloads import authored_replies
from murmur.operators.replies import REPLY_KEYS, number_replies

#: Stands for a mentioned user; it means "somebody".
SOMEBODY = "@某人"
#: An @ with the user name right after it, which ends at white space or punctuation.
MENTION = "@[^" + "".join(f"\\x{{{ord(c):X}}}" for c in DELIMITERS) + "]+"


def pseudonym(secret: bytes):
    """A column function that turns ids into pseudonyms: their HMAC-SHA-256 under ``secret``.

    It runs as a UDF, so that the secret shows up neither in plans nor in event logs.
    """
    @F.pandas_udf("string")
    def hide(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else hmac.digest(secret, i.encode(), "sha256").hex() for i in ids], dtype=object)

    return hide


def hide_mentions(text: Column) -> Column:
    return F.regexp_replace(text, MENTION, SOMEBODY)


def anonymize_comments(captures: DataFrame, secret: bytes) -> DataFrame:
    """Numbered comments (``thread_id``, ``num``, ``author``, ``content``) of saved pages, fit for publishing.

    Equal authors have equal pseudonyms in all threads, and in every run with the
    same ``secret``; an unknown author is null. An empty secret is an error, because
    anybody could then try all ids.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    first = F.min(F.struct("page_seq", "pos", "content", "mid")).alias("f")
    firsts = authored_replies(captures).groupBy(*REPLY_KEYS).agg(first).select(*REPLY_KEYS, "f.*")
    return number_replies(firsts).select("thread_id", "num", pseudonym(secret)("mid").alias("author"), hide_mentions(F.col("content")).alias("content"))
