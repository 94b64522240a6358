"""Encode chunks of texts into token ids and sentence boundaries.

Tokenizing full texts takes about a second per megabyte. If the tokenizer discards whitespace, encoding each
distinct word once gives the same ids several times faster. A probe text determines which strategy is used.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Tokenizer, pre_tokenizers

from holdercheck.llm.batches import sizes_to_offsets, split_words

TOKEN_ID = np.dtype("<u4")

# Limit on the distinct words whose ids are cached per Python worker, at about 40 bytes each.
MAX_CACHED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 64

WordEncoder = Callable[[Tokenizer, list[str]], list[bytes]]

_SENTENCE_END_PATTERN = r"""[.!?…。！？]["'”’»)\]]*"""
_PLAIN_WORD_PATTERN = "^[A-Za-zß-öø-ÿ]+[.,]?$"
_PROBE_TEXT = (
    " It's  two\twords,\nthen ÉTÉ 12 !\r\nStraße. McCoy, así déjà Uncharacteristically."
)

# Byte-level model alphabet: printable Latin-1 maps to itself, and the other bytes map to code points from U+0100 up.
_BYTE_SYMBOLS = {
    byte: 256 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}


def _split_ids_by_word(encoding: Encoding, pieces_per_word: np.ndarray) -> list[bytes]:
    id_bytes = np.array(encoding.ids, TOKEN_ID).tobytes()
    bounds = TOKEN_ID.itemsize * np.searchsorted(
        np.array(encoding.word_ids, np.int64), sizes_to_offsets(pieces_per_word)
    )
    return [id_bytes[start:end] for start, end in pairwise(bounds.tolist())]


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    return _split_ids_by_word(
        tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False),
        np.ones(len(words), int),
    )


def _encode_uncased_words(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    """Encode words for an uncased byte-level tokenizer, bypassing the expensive normalizer for plain words."""
    is_plain = pc.match_substring_regex(
        pa.array(words, pa.string()), _PLAIN_WORD_PATTERN
    ).to_numpy(zero_copy_only=False)
    plain_words = list(compress(words, is_plain))
    normalized = " ".join(plain_words).lower().replace(".", " .").replace(",", " ,")
    minimal_tokenizer = Tokenizer(tokenizer.model)
    minimal_tokenizer.pre_tokenizer = pre_tokenizers.CharDelimiterSplit(
        chr(_BYTE_SYMBOLS[ord(" ")])
    )
    symbols = np.array([_BYTE_SYMBOLS.get(byte, byte) for byte in range(256)], "<u2")
    encoding = minimal_tokenizer.encode(
        symbols[np.frombuffer(normalized.encode(), np.uint8)]
        .tobytes()
        .decode("utf-16-le")
    )
    plain_ids = iter(
        _split_ids_by_word(
            encoding, np.array([1 + (word[-1] in ".,") for word in plain_words], int)
        )
    )
    fallback_ids = iter(_encode_words(tokenizer, list(compress(words, ~is_plain))))
    return [
        next(plain_ids if is_plain_word else fallback_ids)
        for is_plain_word in is_plain.tolist()
    ]


def select_word_encoder(tokenizer: Tokenizer) -> WordEncoder | None:
    """Return the fastest word encoder that matches the tokenizer's output, or None if it is whitespace-sensitive."""
    expected = np.array(
        tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids, TOKEN_ID
    ).tobytes()
    candidates = (_encode_uncased_words, _encode_words)
    return next(
        (
            encode
            for encode in candidates
            if b"".join(encode(tokenizer, _PROBE_TEXT.split())) == expected
        ),
        None,
    )


def _encode_with_cache(
    tokenizer: Tokenizer,
    encode: WordEncoder,
    words: pa.Array,
    cache: dict[str, pa.Array],
) -> pa.Array:
    """Return the ids of each of the distinct ``words``. ``cache`` starts empty and stores ``words`` and ``ids`` arrays."""
    cached_words = cache.get("words", words[:0])
    cached_ids = cache.get("ids", pa.array([], pa.large_binary()))
    positions = pc.index_in(cached_words, words)
    hits = positions.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words)), hits)
    new_words = words.take(misses)
    new_ids = pa.array(
        encode(tokenizer, new_words.to_numpy(zero_copy_only=False).tolist()),
        pa.large_binary(),
    )
    if len(cached_words) < MAX_CACHED_WORDS:
        is_cacheable = pc.less_equal(pc.binary_length(new_ids), _MAX_CACHED_WORD_LENGTH)
        cache["words"] = pa.concat_arrays(
            [cached_words, new_words.filter(is_cacheable)]
        )
        cache["ids"] = pa.concat_arrays([cached_ids, new_ids.filter(is_cacheable)])
    order = np.empty(len(words), np.int64)
    order[np.concatenate([hits, misses])] = np.arange(len(words))
    return pa.concat_arrays([cached_ids.filter(positions.is_valid()), new_ids]).take(
        order
    )


def encode_by_word(
    tokenizer: Tokenizer,
    encode: WordEncoder,
    texts: pa.Array,
    cache: dict[str, pa.Array],
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return each text's token ids and the token offsets at which a sentence or line ends."""
    lines = pc.split_pattern(texts, "\n")
    words = split_words(lines.flatten())
    _, offsets, data = (
        _encode_with_cache(tokenizer, encode, words.vocabulary, cache)
        .take(words.codes)
        .buffers()
    )
    token_offsets = (
        np.frombuffer(offsets, np.int64, len(words.codes) + 1) // TOKEN_ID.itemsize
    )
    ids = np.frombuffer(data, TOKEN_ID, token_offsets[-1])
    ends_sentence = pc.match_substring_regex(
        words.vocabulary, f"{_SENTENCE_END_PATTERN}$"
    ).to_numpy(zero_copy_only=False)
    is_boundary = np.concatenate([[False], ends_sentence[words.codes]])
    is_boundary[words.offsets] = True
    sentence_ends = token_offsets[is_boundary]
    text_bounds = token_offsets[words.offsets[lines.offsets.to_numpy()]]
    return [
        (ids[start:stop], sentence_ends[first:last] - start)
        for (start, stop), (first, last) in zip(
            pairwise(text_bounds), pairwise(np.searchsorted(sentence_ends, text_bounds))
        )
    ]


def encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return token ids and sentence boundaries like ``encode_by_word``, but for any tokenizer."""
    results = []
    for text in texts.to_pylist():
        encoding = tokenizer.encode(text, add_special_tokens=False)
        sentence_ends = [
            match.end()
            for match in re.finditer(rf"{_SENTENCE_END_PATTERN}(?=\s)|\n", text)
        ]
        results.append(
            (
                np.array(encoding.ids, TOKEN_ID),
                np.searchsorted(
                    [start for start, _ in encoding.offsets], sentence_ends
                ),
            )
        )
    return results
