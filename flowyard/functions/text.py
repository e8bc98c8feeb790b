"""Tokenising rules for lines of text.

Two splitting rules are in use:

* ``split_drop_trailing`` follows the Java ``String.split`` rule used by
  classic word counts: trailing empty tokens are dropped, leading and inner
  empty tokens are kept, an empty line gives one empty token and a line made
  only of delimiters gives none.
* ``split_keep_all`` is SQL ``split``: every token is kept, trailing empty
  ones included.

Both split on a literal delimiter (a tab is not a space), keep case,
punctuation and Unicode form, and stay inside whole-stage code generation.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, functions as F
from pyspark.sql.types import StringType


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_keep_all(line, delimiter: str = " ") -> Column:
    """Every token between delimiters, trailing empty tokens included."""
    return F.split(_col(line), re.escape(delimiter), -1)


def split_drop_trailing(line, delimiter: str = " ") -> Column:
    """Tokens with trailing empty ones dropped (Java ``String.split`` rule)."""
    line = _col(line)
    stripped = F.regexp_replace(line, "(?:" + re.escape(delimiter) + r")+\z", "")
    return (F.when((line != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, re.escape(delimiter), -1)))


def explode_tokens(df, line_col: str, word_col: str = "word", delimiter: str = " ",
                   keep_trailing: bool = False):
    """One row per token of ``line_col``; other columns are carried along."""
    tokens = (split_keep_all if keep_trailing else split_drop_trailing)(line_col, delimiter)
    keep = [c for c in df.columns if c != line_col]
    return df.select(*keep, F.explode(tokens).alias(word_col))


def suffix(c, text: str) -> Column:
    """Appends a fixed text to a string column (a null column stays null)."""
    return F.concat(_col(c), F.lit(text))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode form NFC: letters with accents as one character where there is one."""
    return text.str.normalize("NFC")


def terms(line) -> Column:
    """The longest runs of letters, combining marks and decimal digits, in lower case."""
    return F.regexp_extract_all(F.lower(_col(line)), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"))
