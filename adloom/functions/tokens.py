"""Redaction of access tokens, which the API includes in its pagination URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_PARAMETER = "access_token"
TOKEN_PATTERN = TOKEN_PARAMETER + "=[A-Za-z0-9._%-]+"
REDACTED = TOKEN_PARAMETER + "=REDACTED"


def redact_tokens(text: Column) -> Column:
    """Redact every access token in a URL or in text containing URLs."""
    return F.regexp_replace(text, TOKEN_PATTERN, REDACTED)


def count_tokens(text: Column) -> Column:
    """Count the tokens that `redact_tokens` would replace, returning zero for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TOKEN_PATTERN)), F.lit(0))
