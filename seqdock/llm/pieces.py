"""Cut texts into the pieces that byte-level BPE merges on their own."""

from __future__ import annotations

import re
from functools import lru_cache

import regex

#: The published split pattern, in the syntax of the tokenizer libraries.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The white space of this pattern.
SPACES = frozenset(regex.findall(r"\s", "".join(map(chr, range(0xD800)))))


def _ranges(kind: str, top: int) -> str:
    """The characters of a Unicode class up to ``top`` as ranges for a character set of ``re``."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, top + 1)]))
    runs = (m.group() for m in regex.finditer(f"{kind}+", every))
    return "".join(f"\\U{ord(r[0]):08x}-\\U{ord(r[-1]):08x}" for r in runs)


@lru_cache(maxsize=2)
def _pattern(top: int) -> re.Pattern:
    """``PIECES`` with its classes written out for texts without characters beyond ``top``."""
    letter, number, space = (_ranges(kind, top) for kind in (r"\p{L}", r"\p{N}", r"\s"))
    return re.compile(
        PIECES.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]")
        .replace(r"\p{L}", f"[{letter}]").replace(r"\p{N}", f"[{number}]")
        .replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]")
    )


def split_pieces(text: str) -> list[str]:
    """All matches of ``PIECES``. Texts within the 16-bit range, nearly all, are matched with bit
    maps, several times faster."""
    narrow = len(text.encode("utf-16-le")) == 2 * len(text)
    return _pattern(0xFFFF if narrow else 0x10FFFF).findall(text)
