"""Tokenize whole texts inside Spark tasks using a ``tokenizers`` file."""

import json
import os
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gevel.llm.batches import WordCache, sizes_to_offsets, split_bytes, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Lookup table of the possible UTF-8 lead bytes of whitespace characters, plus the ASCII control characters.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_WORDS_PER_TEXT = 64
_TEXTS_PER_CALL = 256


class TokenSpans(NamedTuple):
    """Each token's character span within its text, and the offsets that delimit the tokens of consecutive texts."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def encoder_factory(path: str | None) -> Callable[[], "Encoder"]:
    """Return an encoder factory for a tokenizer file, by default the byte-level one in ``$TOKENIZER_DIR``.

    The factory is serialised to the executors, where it creates the fastest encoder that matches this tokenizer's
    output exactly.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    tokenizer_json = file.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    splits_at_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = config.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    has_subword_affixes = config["model"].get("end_of_word_suffix") or config[
        "model"
    ].get("continuing_subword_prefix")
    has_non_special_added_tokens = not all(
        token["special"] for token in config.get("added_tokens", [])
    )
    vocabulary = config["model"].get("vocab")
    has_contiguous_ids = isinstance(vocabulary, dict) and max(
        vocabulary.values()
    ) < len(vocabulary)
    use_fast_path = (
        splits_at_words
        and has_contiguous_ids
        and not (alters_text or has_subword_affixes or has_non_special_added_tokens)
    )
    return partial(ByteLevelEncoder if use_fast_path else Encoder, tokenizer_json)


class Encoder:
    """Encoder for any tokenizer. Adds no special tokens, and treats any that appear in the input as ordinary text."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        strings, ids = texts.cast(pa.large_string()).to_pylist(), []
        for start in range(0, len(strings), _TEXTS_PER_CALL):
            batch = strings[start : start + _TEXTS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [np.array(encoding.ids, np.uint32) for encoding in encodings]
        return np.concatenate([np.empty(0, np.uint32), *ids]), sizes_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        offsets = [
            self._tokenizer.encode(text, add_special_tokens=False).offsets
            for text in texts.to_pylist()
        ]
        starts, ends = np.array(list(chain(*offsets)), np.int64).reshape(-1, 2).T
        return TokenSpans(
            starts, ends, sizes_to_offsets([len(text_spans) for text_spans in offsets])
        )


class ByteLevelEncoder(Encoder):
    """Encoder for byte-level BPE, where a space followed by a visible character always starts a new token.

    A text's ids are therefore the concatenated ids of its words, so each distinct word needs tokenizing only once.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        tokens = map(
            self._tokenizer.id_to_token,
            range(self._tokenizer.get_vocab_size(with_added_tokens=False)),
        )
        self._token_bytes = np.fromiter(map(len, tokens), np.int32)
        self._ids_of = WordCache(self._encode_words)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = utf8_bytes(texts)
        is_boundary = _word_starts(content)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        ids_per_word = self._ids_of(split_bytes(content, word_offsets))
        return (
            ids_per_word.values.to_numpy(),
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )

    def spans(self, texts: pa.Array) -> TokenSpans:
        """Return token character spans. A token that covers part of a multi-byte character spans all of it."""
        ids, token_offsets = self.ids(texts)
        content, text_offsets = utf8_bytes(texts)
        char_offsets = sizes_to_offsets((content & 0xC0) != 0x80)
        byte_offsets = sizes_to_offsets(self._token_bytes[ids])
        text_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(token_offsets))
        return TokenSpans(
            char_offsets[byte_offsets[:-1] + 1] - 1 - text_starts,
            char_offsets[byte_offsets[1:]] - text_starts,
            token_offsets,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating them to reduce tokenizer calls wherever that cannot change their tokens."""
        content, word_offsets = utf8_bytes(words)
        is_text_start = ~_word_starts(content)[word_offsets] | (
            np.diff(word_offsets, append=0) < 2
        )
        is_text_start[::_WORDS_PER_TEXT] = True
        ids, _ = super().ids(split_bytes(content, word_offsets[is_text_start]))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), word_offsets), ids
        )


def _word_starts(content: np.ndarray) -> np.ndarray:
    """Return a mask over all byte offsets, including the end, marking each space followed by a visible character."""
    is_word_start = np.zeros(len(content) + 1, bool)
    is_word_start[:-2] = (content[:-1] == ord(" ")) & ~_MAY_BE_SPACE[content[1:]]
    return is_word_start
