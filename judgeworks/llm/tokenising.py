"""Encode blocks of texts as token ids, using a ``tokenizers`` library vocabulary file."""

import json
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from judgeworks.llm.texts import Texts, sizes_to_bounds

TOKEN_DTYPE = np.dtype("<u4")

# Split pattern of word-level BPE vocabularies. Matches neither contain nor depend on whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {"type": "WhitespaceSplit"},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_LEVEL_NORMALISERS = (
    {"type": "NFC"},
    {"type": "NFD"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_CACHE_SCHEMA = pa.schema(
    {"word": pa.large_binary(), "ids": pa.large_list(pa.uint32())}
)
_MAX_CACHE_BYTES = 48 << 20
# Uncached words are encoded as one string, with this rare word after each to delimit their ids.
_WORD_SEPARATOR = b" \x01 "
_WORDS_PER_CALL = 200


class Encoder:
    """Produces the ids of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation.

    If the tokenizer handles whitespace-separated words independently, each distinct word is
    encoded once and cached, which is many times faster. Otherwise each text is encoded in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _encodes_words_independently(json.loads(definition))
        self._divider = self._ids(_WORD_SEPARATOR.decode())
        self._memo = _CACHE_SCHEMA.empty_table()

    def encode(self, column: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text. The column must be valid UTF-8 with no nulls."""
        if not self._wordwise:
            return [self._ids(text) for text in column.to_pylist()]
        texts = Texts.of(column)
        words = texts.words()
        word_codes, distinct_words = texts.number(words)
        lookup = self._recall(distinct_words)
        encoded = (
            lookup["ids"]
            .combine_chunks()
            .take(lookup["place"].to_numpy().argsort()[word_codes])
        )
        ids = encoded.values.to_numpy()
        bounds = encoded.offsets.to_numpy()[words.bounds]
        return [ids[start:end] for start, end in pairwise(bounds)]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_DTYPE)

    def _recall(self, words: pa.Array) -> pa.Table:
        """Return each distinct word's ``ids`` and input index (``place``), encoding cache misses."""
        if self._memo.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since common words tend to be cached first.
            self._memo = self._memo[: len(self._memo) // 2]
        indices = pc.index_in(self._memo["word"], words)
        cache_hits = self._memo.append_column("place", indices).filter(
            indices.is_valid()
        )
        miss_indices = np.delete(
            np.arange(len(words), dtype=np.int32), cache_hits["place"].to_numpy()
        )
        new_words = words.take(miss_indices)
        new_entries = pa.table(
            [new_words, self._encode_words(new_words)], schema=_CACHE_SCHEMA
        )
        self._memo = pa.concat_tables([self._memo, new_entries])
        return pa.concat_tables(
            [cache_hits, new_entries.append_column("place", [miss_indices])]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        ids, sizes = [np.zeros(0, TOKEN_DTYPE)], [np.zeros(0, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            batch_ids = self._ids(_WORD_SEPARATOR.join([*batch, b""]).decode())
            word_ends = (
                np.flatnonzero(batch_ids == self._divider[0])
                if len(self._divider) == 1
                else ()
            )
            if len(word_ends) == len(batch):
                ids.append(np.delete(batch_ids, word_ends))
                sizes.append(np.diff(word_ends, prepend=-1) - 1)
            else:
                ids += [self._ids(word.decode()) for word in batch]
                sizes.append([len(word_ids) for word_ids in ids[-len(batch) :]])
        return pa.LargeListArray.from_arrays(
            sizes_to_bounds(np.concatenate(sizes)), np.concatenate(ids)
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this Python worker's encoder, whose word cache is reused across tasks."""
    return Encoder(definition)


def _encodes_words_independently(definition: dict) -> bool:
    def get_steps(component: str, sequence_key: str) -> list[dict]:
        step = definition.get(component)
        return step.get(sequence_key, [step]) if step else []

    added_tokens = [token["content"] for token in definition["added_tokens"]]
    splitter, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [None]
    return (
        splitter in _WORD_PRE_TOKENIZERS
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _WORD_LEVEL_NORMALISERS
            for step in get_steps("normalizer", "normalizers")
        )
        and all(token.split() == [token] for token in added_tokens)
    )
