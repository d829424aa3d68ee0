"""Load a tokenizer and use it to encode and decode batches of texts."""

import json
import os
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from seqlake.llm.arrays import binary_array, flat_bytes, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHE_BYTES = 48 << 20
_WORDS_PER_STRING = 64
_STRINGS_PER_CALL = 256


def read_tokenizer(path: str | None = None) -> str:
    """Read a `tokenizers` JSON file, by default `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`.

    The JSON string is shipped with the job, so executors do not need access to the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


class Encoder:
    """Executor-side encoder from texts to token IDs. Does not add special tokens.

    A byte-level BPE never merges a word with the whitespace after it. For such tokenizers, each
    distinct word is encoded once and cached, which is several times faster than encoding full texts.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._token_bytes = _token_bytes(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token IDs for all texts, and each text's offset into it."""
        if self._token_bytes is None:
            return self._encode_plainly(texts.fill_null(""))
        data, offsets = flat_bytes(texts)
        is_split = _word_ends(data)
        is_split[offsets] = True
        splits = np.flatnonzero(is_split)
        words = binary_array(data, splits).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(splits, offsets)],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _recall(self, words: pa.Array) -> pa.LargeListArray:
        """Look up the token IDs of distinct words in the cache, encoding and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        input_index = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_index = np.full(len(words), -1)
        cache_index[input_index[input_index >= 0]] = np.flatnonzero(input_index >= 0)
        misses = words.filter(cache_index < 0)
        cache_index[cache_index < 0] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, self._encode_words(misses)])
        return self._ids.take(cache_index)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Encode words, concatenating them where the tokenizer is guaranteed to split them again."""
        data, offsets = flat_bytes(words)
        is_split = ~_word_ends(data)[offsets]
        is_split[::_WORDS_PER_STRING] = True
        strings = binary_array(data, offsets[is_split]).cast(pa.large_string())
        ids, _ = self._encode_plainly(strings)
        token_offsets = lengths_to_offsets(self._token_bytes[ids])
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_offsets, offsets), ids
        )

    def _encode_plainly(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts, lengths = [np.empty(0, np.uint32)], []
        for start in range(0, len(texts), _STRINGS_PER_CALL):
            batch = texts.slice(start, _STRINGS_PER_CALL).to_pylist()
            ids = [
                e.ids
                for e in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            parts.append(np.fromiter(chain.from_iterable(ids), np.uint32))
            lengths += map(len, ids)
        return np.concatenate(parts), lengths_to_offsets(lengths)


class Decoder:
    """Executor-side decoder that converts token IDs from `Encoder` back to texts.

    Byte-level BPE tokens only need to be concatenated, which Arrow does in one operation.
    """

    def __init__(self, tokenizer_json: str):
        self._tokens = _byte_tokens(json.loads(tokenizer_json))
        self._tokenizer = (
            Tokenizer.from_str(tokenizer_json) if self._tokens is None else None
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.StringArray:
        """Decode each slice of `ids` between consecutive `offsets` into one text."""
        if self._tokens is None:
            sequences = (ids[start:end].tolist() for start, end in pairwise(offsets))
            texts = [
                self._tokenizer.decode(seq, skip_special_tokens=False)
                for seq in sequences
            ]
            return pa.array(texts, pa.string())
        data, token_offsets = flat_bytes(self._tokens.take(ids))
        return binary_array(data, token_offsets[offsets]).cast(pa.string())


def _byte_tokens(config: dict) -> pa.Array | None:
    """Return the bytes of each token by ID, or None if the tokenizer is not a byte-level BPE.

    The vocabulary maps visible Latin-1 bytes to themselves and all other bytes to consecutive code
    points starting at U+0100.
    """
    model = config["model"]
    if ((config["decoder"] or {}).get("type"), model["type"]) != ("ByteLevel", "BPE"):
        return None
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    code_point_to_byte = dict(enumerate(non_printable, start=0x100))
    tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    for token, token_id in model["vocab"].items():
        if token_id not in tokens:
            tokens[token_id] = token.translate(code_point_to_byte).encode("latin-1")
    return pa.array(
        [tokens.get(n, b"") for n in range(max(tokens) + 1)], pa.large_binary()
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Flag the UTF-8 offsets where a space or line feed follows a known non-whitespace character.

    Only visible ASCII characters and two-byte characters from U+00C0 onward qualify.
    """
    is_end = np.zeros(len(data) + 1, bool)
    is_end[1:] = (data > 0x20) & (data < 0x7F)
    is_end[2:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_end[:-1] &= (data == ord(" ")) | (data == ord("\n"))
    is_end[-1] = False
    return is_end


def _token_bytes(config: dict) -> np.ndarray | None:
    """Return the byte length of each token by ID.

    Return None unless the tokenizer is a byte-level BPE that respects word boundaries.
    """
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added = config["added_tokens"]
    if (
        config["normalizer"]
        or (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or any(
            t["lstrip"] or t["rstrip"] or t["content"].split() != [t["content"]]
            for t in added
        )
    ):
        return None
    sizes = {token_id: len(token) for token, token_id in model["vocab"].items()}
    sizes |= {token["id"]: len(token["content"].encode()) for token in added}
    return np.array([sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)])
