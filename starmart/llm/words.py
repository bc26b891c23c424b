"""Word normalisation for text comparison. A word is a run of letters, digits and non-ASCII characters."""

from __future__ import annotations

SPACE = ord(" ")

_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else SPACE for byte in range(256)
).lower()


def normalize_bytes(utf8: bytes) -> bytes:
    """Lowercase ASCII letters and replace each non-word character with a space, preserving byte offsets."""
    return utf8.translate(_NORMALIZATION_TABLE)
