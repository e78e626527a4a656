"""Lossless tokenization using the JSON definition of a byte-level BPE tokenizer."""

import json
import os
from collections.abc import Callable, Sequence
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# The regex that byte-level BPE uses to split text before applying merges.
_PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in `directory` (default: $TOKENIZER_DIR). Only the driver needs the file."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


class BytePairTokenizer:
    """Produces the same ids as `tokenizers` with `add_special_tokens=False`, about five times as fast.

    Merges run in `tiktoken`. Both libraries encode a literal special token in the text as that token's id.
    """

    def __init__(
        self, definition: str, ranks: dict[bytes, int], special_tokens: dict[str, int]
    ):
        self._definition = definition
        self._fast = tiktoken.Encoding(
            "byte pairs",
            pat_str=_PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._general = None
        self.size: int = self._fast.n_vocab

    def encode(self, text: str) -> np.ndarray:
        try:
            return self._fast.encode_to_numpy(text, allowed_special="all").astype(
                np.int32
            )
        except ValueError:
            # Fall back to `tokenizers`: the `tiktoken` regex engine fails on runs of about a million spaces.
            self._general = self._general or Tokenizer.from_str(self._definition)
            return np.array(
                self._general.encode(text, add_special_tokens=False).ids, np.int32
            )

    def decode(self, ids: Sequence[int]) -> str:
        return self._fast.decode(ids)


def broadcast_tokenizer(
    spark: SparkSession, path: Path
) -> Callable[[], BytePairTokenizer]:
    """Broadcast the vocabulary in `path`, and return a factory that tasks call to build the tokenizer."""
    definition = path.read_text("utf-8")
    config = json.loads(definition)
    if not _is_plain_byte_level_bpe(config):
        raise ValueError(
            f"{path} is not a plain byte-level BPE whose ids follow the order of its merges"
        )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    char_to_byte = _byte_alphabet()
    vocab = config["model"]["vocab"]
    ranks = {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in vocab.items()
        if token not in special_tokens
    }
    broadcast_args = spark.sparkContext.broadcast((definition, ranks, special_tokens))
    return lambda: BytePairTokenizer(*broadcast_args.value)


def _is_plain_byte_level_bpe(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        model["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
    ):
        return False
    merge_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return (
        not pre_tokenizer["add_prefix_space"]
        and pre_tokenizer.get("use_regex", True)
        and merge_ids == sorted(merge_ids)
    )


def _byte_alphabet() -> dict[str, int]:
    """Map BPE characters to bytes. Printable bytes use their Latin-1 character; the rest use U+0100 onward."""
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
