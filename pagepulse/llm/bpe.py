"""Byte-level BPE tokenizer backed by SentencePiece and built from a file of token ranks.

No training is involved. Each byte maps to one character, each token becomes a piece scored by its negative rank,
and the pieces are serialized as a BPE model with normalization disabled. SentencePiece then merges the lowest rank
first, leftmost on ties, matching byte-level BPE. Decoding maps the pieces' characters back to bytes.
"""

import base64
import struct
from collections.abc import Mapping
from itertools import chain
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from pagepulse.llm.batches import map_slices, lengths_to_offsets

# Pre-tokenization pattern for GPT-2-style vocabularies. Merges never cross pre-token boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits added after Unicode 16. Pre-tokenization follows Unicode 16 and treats them as symbols,
# so that token ids match those of other encoders for the same vocabulary.
NEW_UNICODE_RANGES = """
0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD-A7F1 AB6C-AB6D 107BB-107BF 10940-10959
10EC5-10EEE 11B0A 11DB0-11DF1 1246F-1247F 12550-12686 16EA0-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-191D2
1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DFFF 1E6C0-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-3FC3F
"""
_NEW_UNICODE_PATTERN = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), NEW_UNICODE_RANGES
    )
    + "]"
)

# Bytes map to Latin-1 characters, except control characters and space, which SentencePiece treats specially.
_BYTE_TO_CODE_POINT = {byte: 0x100 + byte for byte in range(0x21)}
_CODE_POINT_TO_BYTE = {
    code_point: byte for byte, code_point in _BYTE_TO_CODE_POINT.items()
}
_BYTE_ALPHABET = "".join(
    chr(_BYTE_TO_CODE_POINT.get(byte, byte)) for byte in range(256)
)

# Enum values from SentencePiece's model protobuf.
_NORMAL_PIECE = 1
_UNKNOWN_PIECE = 2
_BPE_MODEL = 2


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64-encoded token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Build a SentencePiece model protobuf in which each piece id equals its token's rank."""
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[token] for token in tokens] != list(range(len(tokens))):
        raise ValueError("Ranks must count from 0 without gaps.")
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("Every single byte needs a rank.")
    pieces = [
        _encode_piece(_token_to_piece(token), -rank, _NORMAL_PIECE)
        for rank, token in enumerate(tokens)
    ]
    # SentencePiece requires an unknown piece. It is never emitted, and its space avoids collisions with real tokens.
    pieces.append(_encode_piece("<no token>", 0, _UNKNOWN_PIECE))
    trainer_spec = _encode_int_field(3, _BPE_MODEL) + _encode_int_field(4, len(pieces))
    # Disable fields 3 to 5: add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normalizer_spec = (
        _encode_bytes_field(1, b"identity")
        + _encode_int_field(3, 0)
        + _encode_int_field(4, 0)
        + _encode_int_field(5, 0)
    )
    return (
        b"".join(pieces)
        + _encode_bytes_field(2, trainer_spec)
        + _encode_bytes_field(3, normalizer_spec)
    )


def _token_to_piece(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_ALPHABET)


def _piece_to_token(piece: str) -> bytes:
    return piece.translate(_CODE_POINT_TO_BYTE).encode("latin-1")


def _encode_piece(text: str, score: float, piece_type: int) -> bytes:
    return _encode_bytes_field(
        1,
        _encode_bytes_field(1, text.encode())
        + _encode_float_field(2, score)
        + _encode_int_field(3, piece_type),
    )


def _encode_int_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_bytes_field(field_number: int, value: bytes) -> bytes:
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value


def _encode_float_field(field_number: int, value: float) -> bytes:
    return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


class BytePairCodec:
    """Column functions that convert between text and token ids, row by row and independently of other columns.

    There are no special tokens; special-token strings are encoded as ordinary text.
    """

    def __init__(self, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN):
        self._engine = SentencePieceProcessor(model_proto=serialise_model(ranks))
        self._pattern = regex.compile(split_pattern)
        pieces = self._engine.id_to_piece(list(range(len(ranks))))
        self._tokens = pa.array(map(_piece_to_token, pieces), pa.binary())

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Null and empty texts produce an empty array."""
        return map_slices(text, self._encode_slice, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. Return null if the array is null or contains a null or out-of-vocabulary id."""
        return map_slices(ids, self._decode_slice, "binary")

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's ``ids`` and their ``decoded`` bytes, using one Python worker instead of two."""

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode_slice(texts)
            return pa.StructArray.from_arrays(
                [ids, self._decode_slice(ids)], ["ids", "decoded"]
            )

        return map_slices(
            text, encode_and_decode, "struct<ids:array<int>,decoded:binary>"
        )

    def _encode_slice(self, texts: pa.Array) -> pa.Array:
        """Encode each distinct pre-token once, then assemble the token ids for each text."""
        has_new_unicode = pc.match_substring_regex(
            texts, _NEW_UNICODE_PATTERN
        ).to_pylist()
        split_texts = [
            pa.array(parts, pa.binary())
            for parts in map(
                self._split, texts.fill_null("").to_pylist(), has_new_unicode
            )
        ]
        pre_tokens = pa.concat_arrays(split_texts).dictionary_encode()
        ids = self._encode_pre_tokens(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets([len(parts) for parts in split_texts])),
            ids.values,
        )

    def _split(self, text: str, has_new_unicode: bool) -> list[str]:
        if not has_new_unicode:
            return self._pattern.findall(text)
        masked_text = regex.sub(_NEW_UNICODE_PATTERN, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked_text)
        ]

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> pa.ListArray:
        merged_ids = self._engine.encode(
            [_token_to_piece(token) for token in pre_tokens.to_pylist()], num_threads=1
        )
        # A pre-token in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        vocab_ranks = pc.index_in(pre_tokens, self._tokens).to_pylist()
        ids = [
            piece_ids if rank is None else [rank]
            for rank, piece_ids in zip(vocab_ranks, merged_ids)
        ]
        flat_ids = pa.array(list(chain.from_iterable(ids)), pa.int32())
        return pa.ListArray.from_arrays(
            lengths_to_offsets([len(piece_ids) for piece_ids in ids]), flat_ids
        )

    def _decode_slice(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten()
        in_vocab = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_vocab, flat_ids, None))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )
