"""Trie-based regular expressions that match many literal names in a single pass over a text."""

import re
from collections.abc import Collection, Sequence
from itertools import groupby
from math import isqrt
from os.path import commonprefix

WORD_CHARACTERS = r"\p{L}\p{Nd}"

_MAX_PREFILTER_LENGTH = 8
_MAX_FLAT_BRANCHES = 8


def build_longest_match_pattern(
    names: Collection[str], whole_words: bool = False
) -> str:
    """Build a regex whose group 1 captures the longest of `names` starting at each position.

    Names are matched in a lookahead, so overlapping matches are found. With `whole_words`, a match
    must not be adjacent to a letter or digit, and the text must be padded with a leading space.
    """
    trie_pattern = _build_trie_pattern(sorted(set(names))) if names else "(?!)"
    if whole_words:
        return f"[^{WORD_CHARACTERS}](?=({trie_pattern})(?![{WORD_CHARACTERS}]))"
    return f"{_build_prefilter(names)}(?=({trie_pattern}))"


def _build_char_class(characters: Collection[str]) -> str:
    return f"[{re.escape(''.join(sorted(set(characters))))}]"


def _build_prefilter(names: Collection[str]) -> str:
    """Build a cheap lookahead on the next few characters that rejects most non-matching positions."""
    length = min(_MAX_PREFILTER_LENGTH, min(map(len, names), default=0))
    return f"(?={''.join(_build_char_class([name[i] for name in names]) for i in range(length))})"


def _build_trie_pattern(names: Sequence[str]) -> str:
    """Build a longest-match regex from sorted, distinct names, factoring out common prefixes."""
    if len(names) == 1:
        return re.escape(names[0])
    prefix = commonprefix(names)
    suffixes = [name[len(prefix) :] for name in names]
    branches = {
        first_char: _build_trie_pattern(list(group))
        for first_char, group in groupby(
            filter(None, suffixes), key=lambda suffix: suffix[0]
        )
    }
    return f"{re.escape(prefix)}(?:{_build_alternation(branches)}{'|' if '' in suffixes else ''})"


def _build_alternation(branches: dict[str, str]) -> str:
    """Join branches keyed by first character into an alternation.

    Alternatives are tried sequentially, so large sets are split into blocks guarded by a lookahead.
    """
    if len(branches) <= _MAX_FLAT_BRANCHES:
        return "|".join(branches.values())
    first_chars = list(branches)
    block_size = isqrt(len(branches)) + 1
    blocks = [
        first_chars[start : start + block_size]
        for start in range(0, len(first_chars), block_size)
    ]
    return "|".join(
        f"(?={_build_char_class(block)})(?:{'|'.join(branches[first_char] for first_char in block)})"
        for block in blocks
    )
