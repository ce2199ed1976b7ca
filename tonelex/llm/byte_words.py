"""Words of a text cut out of its UTF-8 bytes by one table.

The table turns A-Z into a-z and every ASCII byte that is neither a letter nor a
digit into a space; bytes of other characters stay.  Splitting the result gives the
words in order.
"""

from __future__ import annotations

TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def plain_words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text; null has none."""
    return text.translate(TABLE).split() if text else []
