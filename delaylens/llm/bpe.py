"""Corpus-scale byte-pair encoding (BPE) and decoding, using ``merge_trees`` to apply the merges.

Vocabularies are loaded from the JSON format of the ``tokenizers`` library, which also provides the normalizers and
pre-tokenizers. Encoding and decoding are narrow transformations: there is no shuffle, and each worker holds only a
few megabytes of text at a time.
"""

import json
import re
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delaylens.llm.batches import list_array, map_batches, map_texts
from delaylens.llm.documents import select_texts
from delaylens.llm.merge_trees import MergeRules, filter_lists, merge_words, sum_lists
from delaylens.llm.pieces import PieceEncoder
from delaylens.sources import files

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "fuse_unk",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")
# Surrogates never occur in valid text, so each added token can use one as a single-character placeholder word.
_SURROGATES = range(0xD800, 0xE000)


def encode_documents(
    docs: DataFrame, tokenizer_file: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids`` and optionally the round-tripped text as ``decoded``.

    The ids match the ``tokenizers`` library with no special token insertion, truncation or padding. A special token
    that appears literally in the text is encoded as its id. Null or empty text yields no ids and decodes to an empty
    string. Duplicate rows and rows with a null id are encoded as usual. Text and word lengths are unlimited.
    """
    tokenizer_broadcast = _broadcast_tokenizer(docs, tokenizer_file)

    def encode_batch(batch: pa.RecordBatch) -> dict:
        codec = _get_codec(tokenizer_broadcast.value)
        ids = codec.encode(batch["text"])
        columns = {"doc_id": batch["doc_id"], "token_ids": ids}
        return columns | {"decoded": codec.decode(ids)} if with_decoded else columns

    return map_texts(
        select_texts(docs),
        encode_batch,
        "doc_id long, token_ids array<int>" + ", decoded string" * with_decoded,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_file: str) -> DataFrame:
    """Decode ``token_ids``, returning ``doc_id`` and ``text``. Keeps special tokens and skips null or unknown ids."""
    tokenizer_broadcast = _broadcast_tokenizer(encoded_df, tokenizer_file)

    def decode_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text": _get_codec(tokenizer_broadcast.value).decode(
                    batch["token_ids"]
                ),
            }
        )

    token_ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("token_ids").cast("array<int>")
    )
    return map_batches(
        token_ids_df,
        lambda batches: map(decode_batch, batches),
        "doc_id long, text string",
    )


class BytePairCodec:
    """Encodes and decodes Arrow arrays using a JSON tokenizer definition."""

    def __init__(self, tokenizer_json: str):
        settings = _validate_settings(json.loads(tokenizer_json))
        model = settings["model"]
        vocabulary = settings["model"]["vocab"]
        added_tokens = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }

        preprocessor = Tokenizer.from_str(
            json.dumps(settings | {"model": model | {"vocab": {}, "merges": []}})
        )
        self._normalizer = preprocessor.normalizer
        self._splitter = preprocessor.pre_tokenizer
        self._stand_ins = dict(zip(added_tokens, map(chr, _SURROGATES)))
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        placeholder_ids = {
            self._stand_ins[token]: token_id for token, token_id in added_tokens.items()
        }
        unk_id = vocabulary.get(model.get("unk_token"), -1)
        self._inner_ids = _build_char_id_table(vocabulary, "", placeholder_ids, unk_id)
        self._final_ids = _build_char_id_table(
            vocabulary, model.get("end_of_word_suffix") or "", placeholder_ids, unk_id
        )
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = MergeRules(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )
        self._pieces = PieceEncoder(settings, self._encode_pieces)

        self._spells_bytes = settings["decoder"] is not None
        self._spellings = _spellings(vocabulary | added_tokens, self._spells_bytes)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._pieces.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Join tokens with spaces or, with a byte-level decoder, decode their concatenated bytes as UTF-8."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            tokens, lengths = tokens.drop_null(), sum_lists(
                tokens.is_valid().to_numpy(zero_copy_only=False), lengths
            )
        joined = pc.binary_join(
            list_array(lengths, tokens), b"" if self._spells_bytes else b" "
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        words_by_piece = list(map(self._words, pieces))
        words = list(chain.from_iterable(words_by_piece))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), "<u4"
        )

        symbols = self._inner_ids.take(code_points, mode="clip")
        word_ends = np.cumsum(lengths) - 1
        symbols[word_ends] = self._final_ids.take(code_points[word_ends], mode="clip")
        ids, lengths = merge_words(
            *filter_lists(symbols, lengths, symbols >= 0), self._rules
        )
        word_counts = np.fromiter(map(len, words_by_piece), np.int64, len(pieces))
        return list_array(sum_lists(lengths, word_counts), ids.astype(np.int32))

    def _words(self, text: str) -> list[str]:
        words = []
        for part in self._added_pattern.split(text):
            if part in self._stand_ins:
                words.append(self._stand_ins[part])
            elif normalized := (
                self._normalizer.normalize_str(part) if self._normalizer else part
            ):
                words += (
                    [word for word, _ in self._splitter.pre_tokenize_str(normalized)]
                    if self._splitter
                    else [normalized]
                )
        return words


@lru_cache(maxsize=1)
def _get_codec(tokenizer_json: str) -> BytePairCodec:
    return BytePairCodec(tokenizer_json)


def _broadcast_tokenizer(df: DataFrame, tokenizer_file: str):
    """Read, validate and broadcast the tokenizer JSON. Its size depends on the vocabulary, not the corpus."""
    tokenizer_json = files.read_text(df.sparkSession, tokenizer_file)
    _validate_settings(json.loads(tokenizer_json))
    return df.sparkSession.sparkContext.broadcast(tokenizer_json)


def _validate_settings(settings: dict) -> dict:
    model = settings["model"]
    decoder = settings["decoder"]
    added_tokens = settings["added_tokens"]
    unsupported = [option for option in _UNSUPPORTED_MODEL_OPTIONS if model.get(option)]
    unsupported += [
        f"{option} tokens"
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(token[option] for token in added_tokens)
    ]
    if model.get("type") != "BPE":
        unsupported.append(f"a {model.get('type')} model")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"a {decoder['type']} decoder")
    if len(added_tokens) > len(_SURROGATES):
        unsupported.append(f"over {len(_SURROGATES)} added tokens")
    if unsupported:
        raise ValueError(
            f"the tokenizer needs what is not supported: {', '.join(unsupported)}"
        )
    return settings


def _build_char_id_table(
    vocabulary: dict[str, int], suffix: str, extra_ids: dict[str, int], unk_id: int
) -> np.ndarray:
    """Map each code point to the id of its character plus ``suffix``. The last entry covers all higher code points."""
    ids = {
        token[0]: token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    } | extra_ids
    table = np.full(max(map(ord, ids), default=0) + 2, unk_id, np.int64)
    table[list(map(ord, ids))] = list(ids.values())
    return table


def _spellings(vocabulary: dict[str, int], byte_level: bool) -> pa.BinaryArray:
    """Map each id to its token's UTF-8 encoding, or to its raw bytes for a byte-level token. Unused ids are null."""
    # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onwards.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }

    token_bytes = [None] * (max(vocabulary.values(), default=0) + 1)
    for token, token_id in vocabulary.items():
        is_byte_token = byte_level and all(char in char_to_byte for char in token)
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token)) if is_byte_token else token.encode()
        )
    return pa.array(token_bytes, pa.binary())
