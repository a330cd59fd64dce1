"""Cutting text where no pre-token of a byte-level vocabulary crosses."""

from __future__ import annotations

import re

_BLANK_AFTER_SPACE = re.compile(r"\s ")
MARK = "\x01"
_BLANKS = re.compile(r" (?<=\s )")
_UNUSUAL_LINE_END = re.compile(r"\n(?:\s|(?<=\s\n))")


def pieces(text: str) -> list[str]:
    """Cut ``text`` before each blank that follows a character other than white space.

    The pieces join to the text, and tokenising them one by one gives the text's tokens.
    """
    if MARK not in text and not _BLANK_AFTER_SPACE.search(text):
        return text.replace(" ", MARK + " ").split(MARK)
    parts = text.split(" ")
    out = [parts[0]]
    for part in parts[1:]:
        if out[-1] and not out[-1][-1].isspace():
            out.append(" " + part)
        else:
            out[-1] += " " + part
    return out


def mark_lines(text: str) -> str | None:
    """``text`` with a mark at each cut of :func:`line_pieces`, or None if its white space is unusual."""
    if MARK in text or _UNUSUAL_LINE_END.search(text) or _BLANKS.search(text):
        return None
    return text.replace("\n", "\x01\n\x01").replace(" ", "\x01 ")


def line_pieces(text: str) -> list[str]:
    """As :func:`pieces`, but line ends without other white space around them are pieces of their own.

    Words at the ends of lines are then the same pieces as elsewhere.
    """
    marked = mark_lines(text)
    return pieces(text) if marked is None else marked.split(MARK)
