"""Terms of texts: runs of letters (and digits), with A-Z lower-cased and all characters beyond ASCII kept as they are."""

from __future__ import annotations

import string

LETTERS = string.ascii_letters.encode()
DIGITS = string.digits.encode()


def term_table(kept: bytes) -> bytes:
    """A table for ``bytes.translate`` that lower-cases A-Z and blanks every ASCII character outside ``kept``.

    What ``translate(table).split()`` then gives are the terms of a UTF-8 text.
    """
    return bytes(value if value > 127 else ord(chr(value).lower()) if value in kept else 32 for value in range(256))
