"""Fast whole-text encoding with a lower-casing, white-space-dropping BPE tokenizer file.

A file with other rules is read as well: its texts take the library's full path, whole and unsplit.

A tokenizer with these rules never joins characters across white space, so a text's ids are those of its
words in order.  Each distinct word of a batch is encoded once and remembered.  Words made of
plain letters, digits and signs are cut into the tokenizer's own pieces here and go straight to
its BPE model; all other words (apostrophes, other alphabets, special tokens) take the
library's full path.
"""

from __future__ import annotations

import json
import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

REMEMBERED_WORDS = 600_000
_PLAIN = re.compile(r"(?:(?!<\|)[!-&(-~À-ÖØ-öø-ÿ])+")
_PIECE = re.compile(r"[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

#: The rules under which a text's ids are those of its words, and a word's those of its pieces.
_BY_WORDS = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
        {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
        {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]},
    "truncation": None,
    "padding": None,
}


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordEncoder:
    """Encodes texts with one tokenizer file; one instance per task."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        rules = json.loads(tokenizer_json)
        self._by_words = all(rules.get(name) == rule for name, rule in _BY_WORDS.items())
        self._bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._model = self._tokenizer.model
        self._letters = {o: self._bytes.pre_tokenize_str(chr(o))[0][0] for o in range(0xC0, 0x100)}
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _piece(self, piece: str) -> bytes:
        ids = self._pieces.get(piece)
        if ids is None:
            ids = _packed([t.id for t in self._model.tokenize(piece if piece.isascii() else piece.translate(self._letters))])
            self._pieces[piece] = ids
        return ids

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if word.isascii() and word.isalpha():
                ids = self._piece(word.lower())
            elif _PLAIN.fullmatch(word):
                ids = b"".join(map(self._piece, _PIECE.findall(word.lower())))
            else:
                ids = _packed(self._tokenizer.encode(word, add_special_tokens=False).ids)
            self._words[word] = ids
        return ids

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, ``end_id`` after each, and the number of ids per text."""
        if not self._by_words:
            found = [[*x.ids, end_id] for x in self._tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)]
            return np.array([i for ids in found for i in ids], np.uint32), np.array([len(ids) for ids in found], np.int64)
        for memory in (self._words, self._pieces):
            if len(memory) > REMEMBERED_WORDS:
                memory.clear()
        words = pc.ascii_split_whitespace(texts)
        flat = words.flatten().dictionary_encode()
        known = [self._word(w) for w in flat.dictionary.to_pylist()] + [_packed([end_id])]
        bounds = np.cumsum([0, *map(len, known)]) >> 2
        store = pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(np.frombuffer(b"".join(known), "<u4")))
        ends = np.cumsum(pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64) + 1)
        codes = np.full(ends[-1], len(known) - 1, np.int32)
        inside = np.ones(len(codes), bool)
        inside[ends - 1] = False
        codes[inside] = flat.indices.to_numpy(zero_copy_only=False)
        ids = store.take(pa.array(codes)).flatten().to_numpy(zero_copy_only=False)
        return ids, np.diff(np.cumsum(np.diff(bounds)[codes])[ends - 1], prepend=0)
