"""Words that are runs of ASCII letters, digits and any characters beyond ASCII."""

from __future__ import annotations

#: What each byte counts as: A to Z lower-cased, ASCII letters and digits and bytes beyond ASCII as they are, others a space.
COUNTS_AS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def spaced_words(text: bytes | None) -> bytes:
    """The words of a UTF-8 text with single spaces between them; nothing for null."""
    return b" ".join((text or b"").translate(COUNTS_AS).split())
