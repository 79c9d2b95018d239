"""Tokenize a batch of texts and extract word-shape features for sequence tagging."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from recfunnel.llm.kernels import text
from recfunnel.llm.kernels.crf import Chains

# Words that introduce or are part of PII, grouped by category. All other words are represented only by their shape.
CUE_WORDS = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra",
    "greeting": "dear regards sincerely signed author",
    "naming": "name nom nombre heiße appelle llamo",
    "road": "street avenue road lane drive boulevard",
    "road_first": "rue calle avenida",
    "secret": "token key secret password passwd pwd bearer api_key apikey passwort contraseña",
    "phone": "phone tel telefon téléphone teléfono call fax mobile",
    "account": "iban ssn card account passport",
    "at": "at",
    "dot": "dot",
}

TABLE_BITS = 14

# Context window size in tokens per side. Each text is padded with this many boundary tokens (a byte invalid in UTF-8).
CONTEXT_RADIUS = 3
_BOUNDARY_BYTE = 0xFF

_BLANK = 0
_LOWER = 1
_UPPER = 2
_DIGIT = 4
_MARK = 8
_BYTE_CLASSES = text.make_translation_table(
    {
        bytes(range(0x21)): _BLANK,
        ascii_lowercase.encode() + b"_" + bytes(range(0x80, _BOUNDARY_BYTE)): _LOWER,
        ascii_uppercase.encode(): _UPPER,
        digits.encode(): _DIGIT,
    },
    default=_MARK,
)

# Tokens that contain a digit are bucketed by length using these thresholds.
_LENGTH_BUCKETS = np.searchsorted(
    [1, 2, 3, 4, 5, 6, 9, 12, 15, 20, 32], np.arange(33), "right"
).astype(np.uint32)

# Each template combines the shapes or cues of tokens at the given relative offsets.
FEATURE_TEMPLATES = [
    *[[("shape", offset)] for offset in range(-2, 3)],
    *[[("cue", offset)] for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS + 1)],
    *[
        [("cue", offset), ("cue", offset + 2)]
        for offset in range(-CONTEXT_RADIUS, CONTEXT_RADIUS - 1)
    ],
    *[[("shape", 0), ("shape", offset)] for offset in (-2, -1, 1, 2)],
    [("shape", 0), ("cue", -1)],
    [("shape", 0), ("shape", -1), ("cue", -2)],
    [("shape", 0), ("shape", -1), ("shape", -2), ("cue", -3)],
]
NUM_FEATURES = len(FEATURE_TEMPLATES) << TABLE_BITS


@dataclass(frozen=True)
class Tokens:
    """Word and single-punctuation tokens, stored as byte spans of ``data``. ``offsets`` marks where each text starts."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    traits: dict[str, np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        """Tokenize a non-empty batch."""
        data, offsets = text.to_utf8_buffer(
            texts, b" " + bytes([_BOUNDARY_BYTE]) * CONTEXT_RADIUS + b"\n"
        )
        classes = text.translate(data, _BYTE_CLASSES)
        in_word = classes - np.uint8(1) < _DIGIT
        is_punct = classes == _MARK
        starts = np.flatnonzero(is_punct | (in_word > np.roll(in_word, 1)))
        ends = np.flatnonzero(is_punct | (in_word > np.roll(in_word, -1))) + 1

        first_class = classes[starts].astype(np.uint32)
        prev_byte = data[starts - 1]
        class_flags = np.bitwise_or.reduceat(classes, starts)
        buckets = _LENGTH_BUCKETS[
            np.minimum(
                ends - starts,
                np.where(class_flags & _DIGIT, len(_LENGTH_BUCKETS) - 1, 2),
            )
        ]
        spacing = (prev_byte <= ord(" ")).astype(np.uint32) + (prev_byte == ord("\n"))
        shapes = (
            3
            * np.where(
                first_class == _MARK,
                data[starts],
                (buckets << 8) + (first_class << 3) + class_flags,
            )
            + spacing
        )
        attributes = {
            "shape": shapes,
            "cue": _lookup_cues(text.hash_spans(text.fold_case(data), starts, ends)),
        }
        return cls(
            data,
            offsets,
            starts,
            ends,
            {
                name: np.pad(value, CONTEXT_RADIUS, "wrap")
                for name, value in attributes.items()
            },
        )

    def is_edge(self) -> np.ndarray:
        """Return a mask of the boundary tokens that separate texts."""
        return self.data[self.starts] == _BOUNDARY_BYTE

    def chain(self) -> Chains:
        """Return all tokens as one sequence. Prose has few distinct contexts, so features are computed once for each."""
        context_hashes = np.zeros(len(self.starts), np.uint64)
        for attribute, offset in sorted(set().union(*FEATURE_TEMPLATES)):
            context_hashes += self._trait(attribute, offset)
            context_hashes *= np.uint64(0x9E3779B97F4A7C15)
        contexts = pa.array(context_hashes).dictionary_encode().indices.to_numpy()
        representatives = np.zeros(contexts.max() + 1, np.int64)
        representatives[contexts] = np.arange(len(contexts))

        features = np.empty((len(representatives), len(FEATURE_TEMPLATES)), np.int64)
        for template_idx, template in enumerate(FEATURE_TEMPLATES):
            feature_hash = np.uint32(template_idx)
            for attribute, offset in template:
                feature_hash = (
                    self._trait(attribute, offset)[representatives] + feature_hash
                ) * np.uint32(0x9E3779B1)
            features[:, template_idx] = (feature_hash >> (32 - TABLE_BITS)) + (
                template_idx << TABLE_BITS
            )
        return Chains(
            features.ravel(),
            np.full(len(representatives), len(FEATURE_TEMPLATES)),
            contexts,
            np.array([len(contexts)]),
        )

    def code_points(self, byte_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte offsets to text indices and code point offsets within those texts."""
        continuation_bytes = np.flatnonzero(self.data >> 6 == 2)
        text_indices = np.searchsorted(self.offsets, byte_offsets, "right") - 1
        text_starts = self.offsets[text_indices]
        return text_indices, byte_offsets - text_starts - (
            np.searchsorted(continuation_bytes, byte_offsets)
            - np.searchsorted(continuation_bytes, text_starts)
        )

    def _trait(self, name: str, offset: int) -> np.ndarray:
        return self.traits[name][CONTEXT_RADIUS + offset :][: len(self.starts)]


def _lookup_cues(hashes: np.ndarray) -> np.ndarray:
    word_to_cue = {
        word: cue_id
        for cue_id, group in enumerate(CUE_WORDS.values(), 1)
        for word in group.split()
    }
    data, offsets = text.to_utf8_buffer(pa.array(list(word_to_cue)))
    cue_hashes = text.hash_spans(data, offsets[:-1], offsets[1:])
    order = np.argsort(cue_hashes)
    cues = np.zeros(len(hashes), np.uint32)
    match_indices, positions = text.lookup_sorted_hashes(cue_hashes[order], hashes)
    cues[match_indices] = np.array(list(word_to_cue.values()))[order[positions]]
    return cues
