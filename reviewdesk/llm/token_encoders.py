"""A common interface to tokenizer libraries, including detection of safe split points.

A boundary between two characters is *stable* if, in any context, the tokens on each side
depend only on that side. Agreement between two encodings does not guarantee this, so
stability is derived from the tokenizer definition. For unsupported definitions, ``can_cut``
is false and texts are encoded without splitting.
"""

import json
import os
import re
from itertools import pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from sentencepiece import sentencepiece_model_pb2 as proto

from reviewdesk.llm.batches import slice_by_bytes, sum_by_offsets, split_before_spaces

# Splits into contractions, runs of letters, single digits and runs of symbols.
_WORD_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Boundaries where both the pattern above and the byte-level pre-tokenizer start a new match,
# without lookbehind: at the first space or newline after a word, between a letter and a digit,
# and between either and punctuation. None of these pairs compose under NFC.
_SAFE_SPLIT_PATTERN = re.compile(
    r"\S[ \n]|[A-Za-z][0-9]|[0-9A-Za-zА-яぁ-ゖァ-ヺ一-龥가-힣][,.;:!?/+。、，！？]"
)

# Normalisers that transform each side of such a boundary independently.
_LOCAL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# The most common segment: a space, plain letters and optional punctuation. The supported
# normalisers and pre-tokenizers map it character by character to one pre-token for the word
# and another for the punctuation.
_PLAIN_WORD_PATTERN = re.compile(r"( [A-Za-zÀ-ÖØ-öø-ÿА-я]+)([,.;:!?]?)")

# Encodings use far more memory than their source text, so keep batches small.
_ENCODE_BATCH_BYTES = 1 << 17


class JsonEncoder:
    """Encoder for a ``tokenizers`` file. Special tokens in the text count as one token each."""

    def __init__(self, definition: bytes) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizers.Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        added_tokens = config["added_tokens"]
        self._bound_pairs = {
            a + b for token in added_tokens for a, b in pairwise(token["content"])
        }
        self._added_tokens = re.compile(
            "|".join(re.escape(token["content"]) for token in added_tokens) or "(?!)"
        )
        self.can_cut = (
            all(
                step in _LOCAL_NORMALISERS
                for step in _get_stage_steps(config["normalizer"])
            )
            and _splits_words(_get_stage_steps(config["pre_tokenizer"]))
            and all(map(_is_plain_token, added_tokens))
        )

    def is_stable(self, pair: str) -> bool:
        """Return whether the boundary between the two characters is stable."""
        return bool(_SAFE_SPLIT_PATTERN.match(pair)) and pair not in self._bound_pairs

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end character offsets of each token."""
        return self._tokenizer.encode(text, add_special_tokens=False).offsets

    def counts(self, bodies: pa.Array) -> np.ndarray:
        """Count tokens per text, encoding each distinct word between stable boundaries once."""
        if not self.can_cut:
            return self._whole_counts(bodies)
        parts, text_offsets = split_before_spaces(bodies)
        parts = parts.dictionary_encode()
        return sum_by_offsets(
            self._part_counts(parts.dictionary)[parts.indices.to_numpy()], text_offsets
        )

    def _part_counts(self, parts: pa.Array) -> np.ndarray:
        """Count tokens per part.

        Plain words are passed directly to the model to skip offset tracking, the dominant cost.
        """
        tokenize = self._tokenizer.model.tokenize
        translation_table = self._spelling()
        punctuation_counts = {mark: len(tokenize(mark)) for mark in ("", *",.;:!?")}

        def count_plain_word(part: str) -> int:
            word_match = _PLAIN_WORD_PATTERN.fullmatch(part)
            if not word_match or self._added_tokens.search(part):
                return -1
            return (
                len(tokenize(word_match[1].translate(translation_table)))
                + punctuation_counts[word_match[2]]
            )

        counts = np.fromiter(
            map(count_plain_word, parts.cast(pa.large_string()).to_pylist()), np.int64
        )
        counts[counts < 0] = self._whole_counts(parts.filter(counts < 0))
        return counts

    def _spelling(self) -> dict[int, str]:
        """Build a translation table from the space and plain letters to their model input."""
        normaliser = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> str:
            normalised = normaliser.normalize_str(text) if normaliser else text
            return pre_tokenizer.pre_tokenize_str(normalised)[0][0]

        letters = (
            chr(code)
            for code in range(ord("я") + 1)
            if _PLAIN_WORD_PATTERN.match(f" {chr(code)}")
        )
        char_map = {letter: preprocess(letter) for letter in letters}
        return str.maketrans(char_map | {" ": preprocess(" a")[:-1]})

    def _whole_counts(self, bodies: pa.Array) -> np.ndarray:
        texts = bodies.cast(pa.large_string())
        counts = np.zeros(len(bodies), np.int64)
        for row_slice in slice_by_bytes(texts, _ENCODE_BATCH_BYTES):
            batch = texts[row_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            counts[row_slice] = list(map(len, encodings))
        return counts


class SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model.

    BPE never merges across a character pair that does not occur in any vocabulary piece.
    """

    def __init__(self, definition: bytes) -> None:
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        model = proto.ModelProto.FromString(definition)
        pieces = (entry.piece.replace("▁", " ") for entry in model.pieces)
        self._bound_pairs = {a + b for piece in pieces for a, b in pairwise(piece)}
        self.can_cut = (
            model.trainer_spec.model_type == model.trainer_spec.BPE
            and model.trainer_spec.byte_fallback
            and not model.normalizer_spec.precompiled_charsmap
        )

    def is_stable(self, pair: str) -> bool:
        """Return whether the boundary between the two characters is stable."""
        pair = pair.replace("▁", " ")
        return pair[0] != " " and pair not in self._bound_pairs

    def offsets(self, text: str) -> list[tuple[int, int]]:
        """Return the start and end character offsets of each token."""
        return self._processor.encode(text, out_type="offset_mapping")["offsets"]

    def counts(self, bodies: pa.Array) -> np.ndarray:
        """Count tokens per text."""
        return np.array(
            [len(self._processor.encode(body.as_py())) for body in bodies], np.int64
        )


Encoder = JsonEncoder | SentencePieceEncoder


def _get_stage_steps(stage: dict | None) -> list[dict]:
    if stage is None:
        return []
    return stage.get("normalizers") or stage.get("pretokenizers") or [stage]


def _splits_words(steps: list[dict]) -> bool:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return True
        case [
            {
                "type": "Split",
                "pattern": pattern,
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            return pattern == {"Regex": _WORD_SPLIT_PATTERN}
    return False


def _is_plain_token(token: dict) -> bool:
    """Return whether an added token has no spaces and is matched literally in any context."""
    options = ("single_word", "lstrip", "rstrip", "normalized")
    return " " not in token["content"] and not any(token[option] for option in options)
