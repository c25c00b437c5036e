"""Words of a text as bytes: runs of letters and digits, A-Z in lower case, other scripts as they are."""

from __future__ import annotations

#: What each byte of UTF-8 becomes: ASCII letters their lower case, digits and all of other scripts themselves, the rest a space.
TABLE = bytes(b if chr(b).isalnum() or b >= 0x80 else 0x20 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    """The words of a text in their order; none for null."""
    return (text or "").encode().translate(TABLE).split()
