"""Gate links: the URL shown in the QR code and the token inside a logged URL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scan_url(base, token) -> Column:
    """``<base>/scan?token=<token>``, nothing escaped or added."""
    base = F.lit(base) if isinstance(base, str) else base
    token = F.col(token) if isinstance(token, str) else token
    return F.concat(base, F.lit("/scan?token="), token)


def token_from_url(url) -> Column:
    """First ``token`` query parameter of a link, percent-decoded; null if absent.

    The rest of the link may be malformed.
    """
    url = F.col(url) if isinstance(url, str) else url
    pattern = r"^[^?#]*\?(?:[^#]*?&)?token=([^&#]*)"
    # A plus sign stands for itself in percent-encoding.
    raw = F.replace(F.regexp_extract(url, pattern, 1), F.lit("+"), F.lit("%2B"))
    return F.when(url.rlike(pattern), F.try_url_decode(raw))
