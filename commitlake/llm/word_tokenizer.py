"""Encode texts with a `tokenizers` definition, tokenizing each distinct word once and caching its token ids."""

from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from commitlake.llm.arrays import Words, interleave_by_mask

REMEMBERED_WORDS = 1_000_000

# A word counts as alphabetic if it contains only these ASCII and Latin-1 letters.
_LETTERS = ascii_letters + "".join(filter(str.isalpha, map(chr, range(0xC0, 0x100))))
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())


class WordTokenizer:
    """Encodes word by word if the tokenizer is found to ignore case and whitespace, falling back to whole texts otherwise."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._spellings = (
            self._spellings_of_letters() if self._reads_words_alone() else None
        )
        self._words = pa.array([], pa.string())
        self._known = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        if self._spellings is None:
            return pa.array(map(self._ids, _to_numpy_strings(texts)), _TOKEN_IDS_TYPE)
        words = Words.between_spaces(texts.cast(pa.string()))
        words = words.refine(Words.between_spaces(_normalize_words(words.distinct)))
        if len(self._words) > REMEMBERED_WORDS:
            self._words, self._known = (
                self._words[: REMEMBERED_WORDS // 2],
                self._known[: REMEMBERED_WORDS // 2],
            )
        cache_indices = pc.index_in(words.distinct, self._words)
        is_cached = cache_indices.is_valid().to_numpy(zero_copy_only=False)
        cache_misses = words.distinct.filter(~is_cached)
        new_ids = self._encode_words(cache_misses)
        self._words, self._known = pa.concat_arrays(
            [self._words, cache_misses]
        ), pa.concat_arrays([self._known, new_ids])
        return words.expand(
            interleave_by_mask(
                is_cached, self._known.take(cache_indices.drop_null()), new_ids
            )
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, passing alphabetic ones directly to the model. The normalizer and pre-tokenizer would double the cost."""
        is_alpha = _is_alphabetic(words)
        tokenize = self._tokenizer.model.tokenize
        normalized = (
            " ".join(_to_numpy_strings(words.filter(is_alpha)))
            .translate(self._spellings)
            .split()
        )
        alpha_ids = pa.array(
            ([token.id for token in tokenize(word)] for word in normalized),
            _TOKEN_IDS_TYPE,
        )
        return interleave_by_mask(
            is_alpha,
            alpha_ids,
            pa.array(
                map(self._ids, _to_numpy_strings(words.filter(~is_alpha))),
                _TOKEN_IDS_TYPE,
            ),
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _reads_words_alone(self) -> bool:
        probe_words = ["1", "'s", *(f"End{char}" for char in punctuation)]
        normalized = " ".join(
            _normalize_words(pa.array(probe_words)).to_pylist()
        ).split()
        per_word_ids = [token_id for word in normalized for token_id in self._ids(word)]
        probe_texts = (
            separator.join(["", *probe_words, ""])
            for separator in [*" \t\n\v\f\r", "  "]
        )
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        if any(
            token.split() != [token] or not token.rstrip(punctuation).lstrip(_LETTERS)
            for token in added_tokens
        ):
            return False
        return all(self._ids(text) == per_word_ids for text in probe_texts)

    def _spellings_of_letters(self) -> dict[int, str] | None:
        """Map each letter to its pre-tokenized form, or return None if a run of letters is split or mapped differently."""

        def pre_tokenize(text: str) -> list[str]:
            normalized = self._tokenizer.normalizer.normalize_str(text)
            return [
                word
                for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(
                    normalized
                )
            ]

        translation_table = {
            ord(letter): "".join(pre_tokenize(letter)) for letter in _LETTERS
        }
        return (
            translation_table
            if pre_tokenize(_LETTERS) == [_LETTERS.translate(translation_table)]
            else None
        )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase alphabetic words and split off their trailing punctuation to reduce the number of distinct words."""
    stripped = pc.ascii_rtrim(words, punctuation)
    normalized = pc.binary_join_element_wise(
        pc.ascii_lower(stripped), pc.utf8_ltrim(words, _LETTERS), " "
    )
    return pc.if_else(_is_alphabetic(stripped), normalized, words)


def _is_alphabetic(words: pa.Array) -> np.ndarray:
    return pc.match_substring_regex(words, f"^[{_LETTERS}]+$").to_numpy(
        zero_copy_only=False
    )


def _to_numpy_strings(texts: pa.Array) -> np.ndarray:
    return texts.to_numpy(zero_copy_only=False)
