"""Normalization and fuzzy matching of commit author names and handles."""

import unicodedata
from itertools import permutations

# Maps accented Latin letters to their ASCII base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def normalize_name(name: str) -> str:
    """Lowercase a name, strip accents and punctuation, and sort its tokens alphabetically."""
    return rf"array_join(sort_array(regexp_extract_all({_fold_case_and_accents(name)}, r'\p{{L}}+', 0)), ' ')"


def name_variants(name: str) -> str:
    """Concatenate a name's first and last tokens in both orders, in full and with the leading one as an initial."""
    first_and_last = [
        "try_element_at(words, 1)",
        "if(size(words) > 1, element_at(words, -1), '')",
    ]
    full_forms = [
        f"{prefix} || {suffix}" for prefix, suffix in permutations(first_and_last)
    ]
    short_forms = [
        f"left({prefix}, 1) || {suffix}"
        for prefix, suffix in permutations(first_and_last)
    ]
    variants = f"slice(array({', '.join(full_forms + short_forms)}), 1, if(size(words) > 1, 4, 1))"
    tokens = rf"regexp_extract_all(translate({_fold_case_and_accents(name)}, '-\'', ''), r'\p{{L}}+', 0)"
    return f"transform(array({tokens}), words -> {variants})[0]"


def deletion_variants(text: str) -> str:
    """Return a string and, if it has at least five characters, all its single-character deletions.

    Strings one typo apart share a variant, subject to that minimum length.
    """
    deletions = f"transform(sequence(1, length({text})), place -> overlay({text}, '', place, 1))"
    return f"array_union(array({text}), if(length({text}) >= 5, {deletions}, array()))"


def extract_handle(text: str) -> str:
    """Extract the letters of a login or an email's local part, dropping any +tag or leading account number."""
    return rf"regexp_replace({_fold_case_and_accents(text)}, r'^\d+\+|[+@\[].*|\P{{L}}', '')"


def likeness(left: str, right: str) -> str:
    """Score Levenshtein similarity from 1 (equal) to 0 (at least half the characters differ, or both are empty)."""
    normalized_distance = f"try_divide(levenshtein({left}, {right}), greatest(length({left}), length({right})))"
    return f"greatest(1 - 2 * {normalized_distance}, 0D)"


def bigram_bitmask(text: str) -> str:
    """Hash the character bigrams of a space-padded string into a bigint bitmask, setting one bit per bigram."""
    bit = f"shiftleft(1L, hash(substr(' ' || {text} || ' ', place, 2)) & 63)"
    return (
        f"aggregate(sequence(1, length({text}) + 1), 0L, (bits, place) -> bits | {bit})"
    )


def likeness_at_most(left: str, right: str) -> str:
    """Compute a cheap upper bound on the `likeness` of two columns.

    Each column needs its `bigram_bitmask` in `<column>_pairs`. The bound holds because one edit
    removes at most two of a string's bigrams.
    """
    missing_counts = ", ".join(
        f"bit_count({source}_pairs & ~{target}_pairs)"
        for source, target in permutations([left, right])
    )
    min_distance = f"shiftright(greatest({missing_counts}) + 1, 1) / greatest(octet_length({left}), octet_length({right}), 1)"
    return f"greatest(1 - 2 * ({min_distance}), 0D)"


def _fold_case_and_accents(text: str) -> str:
    return f"translate(lower({text}), '{''.join(_BASE_LETTERS)}', '{''.join(_BASE_LETTERS.values())}')"
