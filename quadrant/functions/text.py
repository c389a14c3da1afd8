"""String column expressions, all JVM-side except the title decoder."""

from __future__ import annotations

import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Java regexes: \A and \z anchor at the true ends of the string, unlike ^ and $
# ($ also matches before a final line terminator such as a trailing \r).
_DIGITS = r"\A[0-9]+\z"
_C0_AT_ENDS = r"\A[\x00-\x20]+|[\x00-\x20]+\z"


def field(parts: Column, index: int) -> Column:
    """Element ``index`` (0-based) of an array, null when out of range."""
    return F.get(parts, index)


def digits_to_long(text: Column) -> Column:
    """A 64-bit integer when ``text`` is one or more ASCII digits, else null.

    Leading zeros are allowed; signs, separators, spaces, ``\\r`` and values
    beyond the 64-bit range give null.
    """
    return F.when(text.rlike(_DIGITS), text.try_cast("long"))


def strip_c0(text: Column) -> Column:
    """Remove characters U+0000 to U+0020 (spaces, tabs, CR) at both ends.

    ``F.trim`` removes only spaces, so tabs and carriage returns would stay.
    """
    return F.regexp_replace(text, _C0_AT_ENDS, "")


def strip_trailing_cr(text: Column) -> Column:
    return F.regexp_replace(text, r"\r\z", "")


def _decode_one(title):
    if title is None:
        return None
    if "%" in title:
        try:
            title = unquote_to_bytes(title).decode("utf-8")
        except UnicodeDecodeError:
            pass
    if title.isascii():
        return title
    return unicodedata.normalize("NFC", title)


@F.pandas_udf(T.StringType())
def percent_decode_nfc(titles: pd.Series) -> pd.Series:
    """Percent-decode a title (``%XY`` to a byte, bytes read as UTF-8) and put
    the result in Unicode NFC form; a title whose bytes are not valid UTF-8 is
    kept as stored (then normalised).

    Vectorised over Arrow batches; callers apply it to distinct titles only.
    """
    return titles.map(_decode_one)
