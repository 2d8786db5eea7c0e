"""Rotating gate tokens (RFC 6238 TOTP over HMAC-SHA1) as Spark expressions.

The HMAC is built from Spark's ``sha1`` on binary values, so token checks run
inside whole-stage code generation on the executors with no Python in the
data path. The padded keys are derived on the driver once; they are
equivalent to the secret and appear in query plans, so plans and outputs of
token jobs must be kept as restricted as the secret itself.
"""

from __future__ import annotations

import base64
import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

STEP_SECONDS = 45
DIGITS = 10


def decode_secret(secret: str) -> bytes:
    """Base32 secret (case-insensitive, padding optional) to key bytes."""
    s = secret.strip().replace(" ", "").upper()
    s += "=" * (-len(s) % 8)
    return base64.b32decode(s)


def _pads(key: bytes) -> tuple[str, str]:
    block = 64
    if len(key) > block:
        key = hashlib.sha1(key).digest()
    key = key.ljust(block, b"\x00")
    ipad = bytes(b ^ 0x36 for b in key)
    opad = bytes(b ^ 0x5C for b in key)
    return ipad.hex(), opad.hex()


def token_step(ts, seconds: int = STEP_SECONDS) -> Column:
    """``floor(epoch seconds / seconds)`` of a timestamp, exact at microseconds."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("long")


def totp_token(step, key: bytes, digits: int = DIGITS) -> Column:
    """The zero-padded TOTP code of ``step`` for raw ``key`` bytes."""
    step = F.col(step) if isinstance(step, str) else step
    ipad, opad = _pads(key)
    message = F.unhex(F.lpad(F.hex(step.cast("long")), 16, "0"))
    inner = F.unhex(F.sha1(F.concat(F.unhex(F.lit(ipad)), message)))
    digest = F.sha1(F.concat(F.unhex(F.lit(opad)), inner))
    offset = F.conv(F.substring(digest, 40, 1), 16, 10).cast("int")
    word = F.conv(digest.substr(offset * 2 + 1, F.lit(8)), 16, 10).cast("long")
    code = F.pmod(word.bitwiseAND(F.lit(0x7FFFFFFF)), F.lit(10 ** digits))
    return F.lpad(code.cast("string"), digits, "0")
