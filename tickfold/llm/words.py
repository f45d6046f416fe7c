"""Word splitting shared by the text operators.

Texts are handled as UTF-8 bytes: one translation lower-cases A-Z and turns
every separator into a space, and the split then runs at C speed.
"""

from __future__ import annotations


def folding(separators: bytes) -> bytes:
    """A translation table for :func:`words`."""
    return bytes(32 if b in separators else b + 32 if 65 <= b <= 90 else b for b in range(256))


# Words end at white space only.
SPACED = folding(b" \t\n\x0b\f\r")
# Words are runs of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = folding(bytes(b for b in range(128) if not chr(b).isalnum()))


def words(text: str | None, table: bytes) -> list[bytes]:
    """The words of a text; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").translate(table).split()
