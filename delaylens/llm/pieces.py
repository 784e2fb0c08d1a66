"""Cached tokenization that encodes each distinct word once.

Most words in a corpus are repeated, so texts are split into pieces at boundaries that no token can span, and only
pieces missing from the worker's cache are sent to the tokenizer. The rest is vectorized over Arrow buffers.
"""

import os
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from delaylens.sources import files

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

_REMEMBERED_BYTES = 32 * 2**20

# Pre-tokenizer pattern used by tokenizers that drop whitespace and add end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that split at every boundary this module uses, followed by steps that splitting does not affect.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_SPLIT_SAFE_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)
_COLLAPSE_WHITESPACE_STEP = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

_OTHER, _SPACE, _LINE_FEED, _VISIBLE, _STOP, _LETTER = range(6)
_BYTE_CLASS_TABLE = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS_TABLE[ord("!") : ord("~") + 1] = _VISIBLE
_BYTE_CLASS_TABLE[list(string.ascii_letters.encode())] = _LETTER
_BYTE_CLASS_TABLE[list(b" \n,.")] = _SPACE, _LINE_FEED, _STOP, _STOP


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    if directory is not None:
        return files.join_path(directory, name)
    default_dir = os.environ[TOKENIZER_DIR_ENV_VAR]
    return files.join_path(
        (
            default_dir
            if "://" in default_dir
            else f"file://{os.path.abspath(default_dir)}"
        ),
        name,
    )


class PieceEncoder:
    """Encode texts as token ids using a function that encodes individual pieces, caching up to 32 MB of results.

    ``tokenizer_config`` is the parsed tokenizer file. If its steps are not known to be split-safe, each text is
    encoded as a single piece.
    """

    def __init__(
        self, tokenizer_config: dict, encode_pieces: Callable[[list[str]], pa.ListArray]
    ):
        self._cuts = _is_safe_to_split(tokenizer_config)
        self._encode_pieces = encode_pieces
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces, first_piece_indices = _split_into_pieces(
            texts.cast(pa.string()), self._cuts
        )
        dict_encoded = pieces.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(first_piece_indices), ids.values
        )

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.ListArray:
        if self._pieces.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent pieces tend to appear early.
            self._pieces, self._ids = (
                cached.slice(0, len(cached) // 2)
                for cached in (self._pieces, self._ids)
            )
        input_indices = (
            pc.index_in(self._pieces, distinct_pieces).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pieces), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits

        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        new_pieces = distinct_pieces.take(cache_misses)
        ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_pieces(new_pieces.to_numpy(zero_copy_only=False).tolist()),
            ]
        )
        self._pieces, self._ids = pa.concat_arrays([self._pieces, new_pieces]), ids
        return ids.take(cache_indices)


def _split_into_pieces(
    texts: pa.StringArray, split_within_texts: bool
) -> tuple[pa.StringArray, np.ndarray]:
    """Return all pieces as a zero-copy array, and the index of each text's first piece followed by the end index."""
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    text_bytes = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    is_start = np.zeros(len(text_bytes) + 1, bool)
    if split_within_texts:
        is_start[2:-1] = _piece_start_mask(text_bytes)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start).astype(np.int32)
    pieces = pa.StringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(text_bytes)
    )
    return pieces, np.searchsorted(starts, offsets)


def _piece_start_mask(text_bytes: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that start a piece, from the third byte onward.

    A piece starts where whitespace begins, at a comma or period after a letter, or at a word after a line break.
    """
    byte_classes = _BYTE_CLASS_TABLE[text_bytes]
    before_previous = byte_classes[:-2]
    previous = byte_classes[1:-1]
    current = byte_classes[2:]
    # No character from U+00C0 to U+07FF is whitespace.
    after_visible = (previous >= _VISIBLE) | (
        (text_bytes[:-2] >= 0xC3) & (text_bytes[:-2] <= 0xDF)
    )
    return (
        (after_visible & ((current == _SPACE) | (current == _LINE_FEED)))
        | ((previous == _LETTER) & (current == _STOP))
        | (
            (before_previous >= _VISIBLE)
            & (previous == _LINE_FEED)
            & (current == _LETTER)
        )
    )


def _is_safe_to_split(tokenizer_config: dict) -> bool:
    def get_steps(stage: dict | None, steps_key: str) -> list[dict]:
        return [] if stage is None else stage.get(steps_key, [stage])

    def matches_any(step: dict, patterns) -> bool:
        return any(
            all(step.get(name) == value for name, value in pattern.items())
            for pattern in patterns
        )

    pre_tokenizers = get_steps(tokenizer_config["pre_tokenizer"], "pretokenizers")
    if not pre_tokenizers or not matches_any(pre_tokenizers[0], _SPLITTING_STEPS):
        return False
    drops_whitespace = pre_tokenizers[0]["type"] == "Split"
    safe_steps = _SPLIT_SAFE_STEPS + (_COLLAPSE_WHITESPACE_STEP,) * drops_whitespace
    other_steps = (
        get_steps(tokenizer_config["normalizer"], "normalizers") + pre_tokenizers[1:]
    )
    return all(matches_any(step, safe_steps) for step in other_steps) and not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n,.")
        for token in tokenizer_config["added_tokens"]
    )
