"""Small text rules that several operations share."""

from __future__ import annotations

def code_point_bytes() -> dict[int, int]:
    """The printable character that byte-level vocabularies write for each byte: printable
    Latin-1 characters stand for themselves, the other bytes follow from code point 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


def lower_ascii(text: str | None) -> bytes:
    """The text in UTF-8 with the letters A-Z, and no others, in lower case. Null is empty."""
    return (text or "").encode().lower()


def spaced_words(text: str | None) -> list[str]:
    """Words between ASCII white space, with the letters A-Z in lower case."""
    words = lower_ascii(text).split()
    return b"\n".join(words).decode().split("\n") if words else []
