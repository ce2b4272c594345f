"""Pre-tokenization: split text into the pieces within which byte-level BPE applies merges.

Which characters count as letters and digits depends on the Unicode version. It is pinned to 16.0
to match tiktoken, although the ``regex`` package supports later versions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import regex

# The pre-tokenizer of byte-level BPE (Radford et al., 2019).
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The code points that became letters or digits after Unicode 16.0.
_NEWER_UNICODE_CODE_POINTS = """
    558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_CHARS = re.sub(
    r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_CODE_POINTS
)
_PINNED_SPLIT_PATTERN = "(?V1)" + re.sub(
    r"\\p\{[LN]}", rf"[\g<0>--[{_NEWER_UNICODE_CHARS}]]", SPLIT_PATTERN
)


def pretokenize(texts: Sequence[str]) -> list[list[str]]:
    """Return the matches of ``SPLIT_PATTERN`` in each text."""
    # Without newer Unicode characters the patterns are equivalent, and the unpinned one is faster.
    has_newer_chars = re.search(
        f"[{_NEWER_UNICODE_CHARS}]",
        "".join(text for text in texts if not text.isascii()),
    )
    return list(
        map(
            regex.compile(
                _PINNED_SPLIT_PATTERN if has_newer_chars else SPLIT_PATTERN
            ).findall,
            texts,
        )
    )
