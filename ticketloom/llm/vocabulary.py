"""Byte-level BPE vocabulary loading and pre-tokenization."""

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ticketloom.llm.arrays import to_binary_array, unpack_binary_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
_MAY_BE_MULTIBYTE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return Path(folder, name)


class Vocabulary:
    """Tokens and merge rules from a `tokenizers` JSON file, loaded once and then broadcast.

    `merges` holds `(left, right, merged)` token IDs in rank order. Only normalization and
    pre-tokenization are delegated to `tokenizers`, so that Unicode handling matches it exactly.
    """

    def __init__(self, path: str | Path):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        self.size = max([*self.ids.values(), *self.special_ids.values()]) + 1
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [[self.ids[text] for text in (*pair, "".join(pair))] for pair in pairs]
        self.merges = np.array(merges, np.int64).reshape(-1, 3)
        self._check(spec)
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        self._splitting = json.dumps(spec | empty_model)

    def _check(self, spec: dict) -> None:
        model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        token_options = ("single_word", "lstrip", "rstrip", "normalized")
        pre_tokenizer_json = json.dumps(spec["pre_tokenizer"])
        if (
            '"ByteLevel"' not in pre_tokenizer_json
            or '"add_prefix_space": true' in pre_tokenizer_json
            or any(spec["model"].get(option) for option in model_options)
            or any(
                token[option]
                for token in spec["added_tokens"]
                for option in token_options
            )
            or any(re.search(r"\s", token) for token in self.special_ids)
        ):
            raise ValueError(
                "only plain byte-level BPE with literal special tokens is supported"
            )
        ranks = np.arange(len(self.merges))
        rank_by_token = np.full(self.size, -1)
        rank_by_token[self.merges[:, 2]] = ranks
        left, right, merged = rank_by_token[self.merges].T
        if (merged != ranks).any() or (np.maximum(left, right) >= ranks).any():
            raise ValueError(
                "each token must come from one merge, ranked after those of its parts"
            )

    @cached_property
    def _splitter(self) -> Tokenizer:
        return Tokenizer.from_str(self._splitting)

    def pre_tokens(self, texts: Iterable[str]) -> tuple[list[str | int], np.ndarray]:
        """Return a flat list of byte-level pre-tokens and each text's offset into it.

        Special token literals are replaced with their token IDs.
        """
        normalizer = self._splitter.normalizer
        split = self._splitter.pre_tokenizer.pre_tokenize_str
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokens: list[str | int] = []
        offsets = [0]
        for text in texts:
            for part in special_pattern.split(text):
                if part in self.special_ids:
                    tokens.append(self.special_ids[part])
                else:
                    for word, _ in split(
                        normalizer.normalize_str(part) if normalizer else part
                    ):
                        tokens.append(word)
            offsets.append(len(tokens))
        return tokens, np.array(offsets)


def split_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space that follows a visible character; return chunks and text offsets.

    Pre-tokens never cross these boundaries, so chunks can be tokenized independently.
    """
    data, offsets = unpack_binary_array(texts)
    boundaries = np.flatnonzero((data[1:] == 0x20) & (data[:-1] > 0x20)) + 1
    is_ambiguous = (data[boundaries - 1] >= 0x80) & _MAY_BE_MULTIBYTE_SPACE[
        data[boundaries - 2]
    ]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[boundaries[~is_ambiguous]] = is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_binary_array(data, starts), np.searchsorted(starts, offsets)


class ChunkCache:
    """Per-worker cache of values computed for text chunks.

    Retains the first `capacity` bytes of distinct chunks, since frequent ones tend to appear early.
    """

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], capacity: int = 3 * 2**20
    ):
        self._compute = compute
        self._capacity = capacity
        self._chunks = pa.array([], pa.binary())
        self._values: list[pa.Array] = []

    def __call__(self, chunks: pa.Array) -> pa.Array:
        """Return the value for each chunk, computing only cache misses."""
        n_cached = len(self._chunks)
        encoded = pa.concat_arrays([self._chunks, chunks]).dictionary_encode()
        misses = [
            chunk.decode(errors="replace")
            for chunk in encoded.dictionary[n_cached:].to_pandas()
        ]
        values = pa.concat_arrays([*self._values, self._compute(misses)])
        cutoff = (
            np.searchsorted(
                unpack_binary_array(encoded.dictionary)[1], self._capacity, "right"
            )
            - 1
        )
        self._chunks, self._values = encoded.dictionary[:cutoff], [values[:cutoff]]
        return values.take(encoded.indices[n_cached:])
