"""Tokenizers of public vocabularies, loaded once per Python worker."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = {"<|endoftext|>": 50256}
#: White space that is too long for the split pattern, which looks back over all of it.
LONG_SPACE = re.compile(r"\s{20000}")


def tokenizer_folder(folder: str | None) -> str:
    """``folder``, or the one that the environment variable TOKENIZER_DIR names."""
    return folder or os.environ["TOKENIZER_DIR"]


@lru_cache(maxsize=1)
def byte_ranks(folder: str) -> dict[bytes, int]:
    """The id of each token of the byte-level BPE, by its bytes."""
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=1)
def _byte_bpe(folder: str) -> tiktoken.Encoding:
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=byte_ranks(folder),
                             special_tokens=END_OF_TEXT)


@lru_cache(maxsize=2)
def _patient_byte_bpe(folder: str, special: bool) -> tokenizers.Tokenizer:
    found = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    found.encode_special_tokens = not special
    return found


def byte_bpe_ids(text: str, folder: str, special: bool) -> np.ndarray:
    """The byte-level BPE ids of a text; ``special`` reads the names of special tokens as such.

    Texts with very long white space take the slower of two libraries that give the same ids.
    """
    if len(text) >= 20_000 and LONG_SPACE.search(text):
        return np.array(_patient_byte_bpe(folder, special).encode(
            text, add_special_tokens=False).ids, np.uint32)
    encoding = _byte_bpe(folder)
    return (encoding.encode_to_numpy(text, allowed_special="all") if special
            else encoding.encode_to_numpy(text, disallowed_special=()))


@lru_cache(maxsize=1)
def piece_bpe(folder: str) -> sentencepiece.SentencePieceProcessor:
    """The SentencePiece model; it puts a space before each text."""
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(folder, "piece_bpe_32k.model"))


@lru_cache(maxsize=1)
def byte_bpe_sizes(folder: str) -> np.ndarray:
    """The number of bytes of each token of the byte-level BPE, by id."""
    by_id = sorted(byte_ranks(folder).items(), key=lambda token: token[1])
    return np.array([len(token) for token, _ in by_id])


@lru_cache(maxsize=1)
def piece_tokens(folder: str) -> list[bytes]:
    """The bytes of each token of the SentencePiece model, by id; of special ones their names."""
    model = piece_bpe(folder)
    return [bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(model.id_to_piece, range(len(model))))]


@lru_cache(maxsize=1)
def piece_sizes(folder: str) -> np.ndarray:
    """The number of bytes of each token of the SentencePiece model, by id."""
    return np.array([len(token) for token in piece_tokens(folder)])
