"""A byte-level BPE tokenizer file, loaded for use inside tasks."""

from __future__ import annotations

import json
import os
import re

import numpy as np
import tiktoken

#: The split pattern of byte-level BPE vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of white space too long for the pattern's look-ahead, which keeps a way back for every character.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """``name`` in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> dict:
    """{"ranks": bytes -> id, "special": text -> id} of a tokenizer JSON file.

    The file must list its merges in the order of their ids, which is what lets
    ids serve as merge ranks; otherwise ValueError.
    """
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    vocab = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
    pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    merged = [vocab[a + b] for a, b in pairs]
    if merged != sorted(merged):
        raise ValueError(f"{path}: merges are not in the order of their ids")
    return {"ranks": {bytes(byte_of[c] for c in t): i for t, i in vocab.items()}, "special": special}


class Tokenizer:
    """Encodes whole texts and decodes ids; special tokens written in a text count as such."""

    def __init__(self, vocabulary: dict):
        self._bpe = tiktoken.Encoding("vocabulary", pat_str=PATTERN, mergeable_ranks=vocabulary["ranks"], special_tokens=vocabulary["special"])
        self._special = tuple(vocabulary["special"])
        self.pieces = [b""] * (1 + max([*vocabulary["ranks"].values(), *vocabulary["special"].values()]))
        for piece, i in vocabulary["ranks"].items():
            self.pieces[i] = piece
        for text, i in vocabulary["special"].items():
            self.pieces[i] = text.encode()
        self.lengths = np.array([len(p) for p in self.pieces], dtype=np.int64)

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text``. A long run of white space is one piece up to its last character, which goes with what follows."""
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text):
            end = run.end()
            stop = end if end == len(text) or text.startswith(self._special, end) else end - 1
            parts += [self._bpe.encode_to_numpy(text[at : run.start()], allowed_special="all"), self._bpe._encode_single_piece(run[0][: stop - run.start()])]
            at = stop
        parts.append(self._bpe.encode_to_numpy(text[at:], allowed_special="all"))
        return np.concatenate(parts).astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.pieces.__getitem__, ids.tolist())).decode("utf-8", errors="replace")
