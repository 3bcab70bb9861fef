"""Word tokenization for free text in any Unicode script."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_extract_all

_UNSPACED_SCRIPTS = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
_WORD_PATTERN = rf"[a-z0-9]{{2,}}+(?![^\x00-\x7f])|[{_UNSPACED_SCRIPTS}]|[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]{{2,}}"


def words(text_col: str) -> Column:
    """Split text into lowercase alphanumeric tokens, returning an empty array for null.

    In scripts written without spaces, each character is a token.
    """
    return regexp_extract_all(lower(coalesce(text_col, lit(""))), lit(_WORD_PATTERN), 0)
