"""Batch tokenization with a word-level cache, so that frequent words are tokenized only once."""

import json
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from recfunnel.llm.kernels import text

# Size limit of the word-to-token-ID cache. It keeps the first words seen, which include the frequent ones.
MEMORY_BYTES = 16 << 20

# The tokenizer needs about 1 KB of working memory per word.
WORDS_PER_CALL = 4096

_BLANK = 1
_STOP = 2
_VISIBLE = 4
_LETTER = 8
_TWO_BYTES = 16
_BYTE_CLASSES = text.make_translation_table(
    {
        bytes(range(0x21, 0x7F)): _VISIBLE,
        ascii_letters.encode(): _VISIBLE | _LETTER,
        b".,": _VISIBLE | _STOP,
        b" \n": _BLANK,
        bytes(range(0xC3, 0xE0)): _TWO_BYTES,
    }
)


class TokenEncoder:
    """A caching encoder that produces the same IDs as the tokenizer in ``definition``, without adding special tokens.

    A byte-level tokenizer never merges a visible character with the following whitespace, or a letter with a following
    period or comma, so texts are split at those boundaries. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _preserves_word_boundaries(json.loads(definition))
        self.words = self.ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and each text's offset into them."""
        data, offsets = text.to_utf8_buffer(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            classes = text.translate(data, _BYTE_CLASSES)
            is_boundary[1:-1] = classes[1:] & (classes[:-1] >> 2) & (_BLANK | _STOP)
            is_boundary[2:-1] |= (classes[2:] == _BLANK) & (classes[:-2] == _TWO_BYTES)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = text.split_buffer(data, boundaries).dictionary_encode()
        ids, id_offsets = text.to_utf8_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        pa.default_memory_pool().release_unused()
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        matches = pc.index_in(self.words, distinct_words)
        cache_hits = matches.drop_null().to_numpy()
        cache_misses = np.delete(np.arange(len(distinct_words)), cache_hits)
        new_words = distinct_words.take(cache_misses)
        new_ids = [
            self._ask(new_words[start : start + WORDS_PER_CALL])
            for start in range(0, len(new_words), WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays([self.ids.filter(matches.is_valid()), *new_ids])
        if (
            sum(array.nbytes for array in (self.words, new_words, self.ids, *new_ids))
            <= MEMORY_BYTES
        ):
            self.words, self.ids = pa.concat_arrays(
                [self.words, new_words]
            ), pa.concat_arrays([self.ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([cache_hits, cache_misses])))

    def _ask(self, words: pa.Array) -> pa.Array:
        decoded = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encoding = self.tokenizer.encode(
            decoded, is_pretokenized=True, add_special_tokens=False
        )
        return text.split_buffer(
            np.array(encoding.ids, "<u4"),
            np.searchsorted(encoding.word_ids, range(len(words) + 1)),
        )


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_plain_split = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
        "add_prefix_space"
    )
    cross_boundary_tokens = [
        token
        for token in definition.get("added_tokens", [])
        if token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
    ]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and is_plain_split
        and not definition.get("normalizer")
        and not cross_boundary_tokens
    )
