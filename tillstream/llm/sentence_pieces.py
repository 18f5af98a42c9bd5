"""SentencePiece encoding and decoding, with each distinct word segmented only once.

Each task splits its normalised texts into words, deduplicates them, segments those missing from the
per-process cache with shared-prefix Viterbi, and reassembles the token ids per document. Only
uncached words become Python objects, and no shuffle is needed. The SentencePiece library handles
model loading and normalisation.
"""

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

from tillstream.llm.piece_model_file import SegmentationRules
from tillstream.llm.viterbi import Segmenter

# SentencePiece's whitespace marker, which replaces the space at the start of a word.
WORD_MARK = "▁"

# Approximate number of bytes or token ids processed at a time. A longer document is not split.
SLICE_SIZE = 8 << 20

# Size limit of the per-process word-to-ids cache. The cache is reset when it exceeds this.
REMEMBERED_BYTES = 24 << 20

# Score of a user-defined symbol per byte after the first, matching SentencePiece.
_SYMBOL_BONUS = 0.1

_ENCODED_WORDS = pa.schema({"word": pa.string(), "ids": pa.list_(pa.int32())})


class PieceModel:
    """A trained SentencePiece model, BPE or unigram.

    BPE extracts user-defined symbols first, using leftmost-longest matching. In a unigram model
    they compete with ordinary pieces, but with a score that ordinary pieces cannot reach.
    """

    def __init__(self, serialized: bytes):
        self._processor = SentencePieceProcessor(model_proto=serialized)
        self._rules = SegmentationRules.of(serialized)
        symbols = (
            sorted(self._rules.symbols, key=len, reverse=True)
            if self._rules.merges
            else []
        )
        symbol_texts = [symbol.replace(WORD_MARK, " ") for symbol in symbols]
        ids = [[self._processor.piece_to_id(symbol)] for symbol in symbols]
        self._symbol = (
            re.compile("|".join(map(re.escape, symbol_texts)).encode())
            if symbols
            else None
        )
        self._remembered = self._whole_words = pa.record_batch(
            [symbol_texts, ids], _ENCODED_WORDS
        )

    def __reduce__(self) -> tuple[Callable[[bytes], "PieceModel"], tuple[bytes]]:
        return _get_cached_model, (self._processor.serialized_model_proto(),)

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file. Only the driver needs the file; executors receive a copy."""
        return cls(Path(path).read_bytes())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        raw_texts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        normalized = [
            self._processor.normalize(text).replace(WORD_MARK.encode(), b" ")
            for text in raw_texts
        ]
        words, word_offsets = self._cut(normalized)
        dict_encoded = words.dictionary_encode()
        ids_by_word = self._ids_of_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return self._id_lists(
            ids_by_word.values.to_numpy(), ids_by_word.offsets.to_numpy()[word_offsets]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = ids.fill_null([])
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocab = (flat_ids >= 0) & (flat_ids < len(self._surfaces))
        surfaces = self._surfaces.take(
            np.where(in_vocab, flat_ids, self._processor.unk_id())
        )
        surfaces_by_text = pa.ListArray.from_arrays(
            pc.subtract(ids.offsets, ids.offsets[0]), surfaces
        )
        dummy_prefix = (
            " " if self._processor.normalize("a").startswith(WORD_MARK) else ""
        )
        raw_texts = pc.binary_join(surfaces_by_text, b"").to_pylist()
        texts = [
            text.decode(errors="replace").removeprefix(dummy_prefix)
            for text in raw_texts
        ]
        return pa.array(texts, pa.string())

    def _cut(self, texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
        """Split texts into words, returning all words and the index of each text's first word.

        Splits fall only between byte pairs that no piece contains, so they never change the
        encoding. In typical models that means before spaces and around digits and punctuation.
        """
        joined = b"".join(texts)
        data = np.frombuffer(joined, np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_start = np.ones(len(data) + 1, bool)
        is_start[1:-1] = self._breaks[data[:-1], data[1:]]
        is_start[text_starts] = True
        if self._symbol:
            for start, end in pairwise(text_starts):
                for match in self._symbol.finditer(joined, start, end):
                    is_start[match.start()] = is_start[match.end()] = True
        starts = np.flatnonzero(is_start).astype(np.int32)
        words = pa.StringArray.from_buffers(
            len(starts) - 1, *map(pa.py_buffer, (starts, data))
        )
        return words, np.searchsorted(starts, text_starts)

    def _ids_of_words(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids for each of the distinct ``words``, segmenting only cache misses."""
        cache = self._remembered
        uncached = words.filter(pc.invert(pc.is_in(words, cache["word"])))
        ids: list = [None] * len(uncached)
        for index, pieces in self._segmenter.segment(uncached.to_pylist()):
            ids[index] = [
                token_id for piece in pieces for token_id in self._ids_of(piece)
            ]
        cache = pa.concat_batches(
            [cache, pa.record_batch([uncached, ids], _ENCODED_WORDS)]
        )
        self._remembered = (
            cache if cache.nbytes <= REMEMBERED_BYTES else self._whole_words
        )
        return cache["ids"].take(pc.index_in(words, cache["word"]))

    def _id_lists(self, ids: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
        """Split token ids into one list per text, collapsing consecutive unknown ids into one."""
        if (is_unknown := ids == self._processor.unk_id()).any():
            is_repeat = np.concatenate(
                [[False], is_unknown[1:] & is_unknown[:-1], [False]]
            )
            is_repeat[offsets] = False
            ids = ids[~is_repeat[:-1]]
            offsets = offsets - np.cumsum(is_repeat)[offsets]
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _ids_of(self, piece: str) -> list[int]:
        """Look up a piece's token id, falling back to byte token ids and then the unknown id."""
        if piece in self._pieces:
            return [self._pieces[piece]]
        byte_ids = [
            self._processor.piece_to_id(f"<0x{byte:02X}>") for byte in piece.encode()
        ]
        return byte_ids[:1] if self._processor.is_unknown(byte_ids[0]) else byte_ids

    @cached_property
    def _pieces(self) -> dict[str, int]:
        """Mapping of non-special pieces to token ids, with ``WORD_MARK`` replaced by a space."""
        model = self._processor
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ordinary_ids = (
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        )
        return {model.id_to_piece(n).replace(WORD_MARK, " "): n for n in ordinary_ids}

    @cached_property
    def _segmenter(self) -> Segmenter:
        scores = {
            piece: self._processor.get_score(n) for piece, n in self._pieces.items()
        }
        for symbol in self._rules.symbols:
            scores[symbol.replace(WORD_MARK, " ")] = _SYMBOL_BONUS * (
                len(symbol.encode()) - 1
            )
        return Segmenter(scores, self._rules.merges)

    @cached_property
    def _breaks(self) -> np.ndarray:
        """Mask of splittable byte pairs: the second starts a character and no piece has the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for piece in self._pieces:
            data = np.frombuffer(piece.encode(), np.uint8)
            can_split[data[:-1], data[1:]] = False
        return can_split

    @cached_property
    def _surfaces(self) -> pa.BinaryArray:
        """The decoded bytes of each token, indexed by token id."""
        model = self._processor

        def decode_token(token_id: int) -> bytes:
            if model.is_byte(token_id):
                return bytes.fromhex(model.id_to_piece(token_id)[3:5])
            if model.is_control(token_id) or model.is_unknown(token_id):
                return model.decode([token_id]).encode()
            return model.id_to_piece(token_id).replace(WORD_MARK, " ").encode()

        return pa.array(map(decode_token, range(len(model))), pa.binary())


@lru_cache(maxsize=2)
def _get_cached_model(serialized: bytes) -> PieceModel:
    """Return a model shared by a Python worker's tasks, so its lookup tables are built once."""
    return PieceModel(serialized)


def encode(documents: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add ``token_ids``, the encoding of each full text without BOS or EOS tokens.

    With ``verify``, the ids are decoded in the same pass, and ``round_trip`` records whether the
    result equals the input. It is false if the model's normalisation changed the text; as in
    SentencePiece, a literal ``▁`` decodes to a space.

    Null and empty texts produce empty lists. All rows are returned regardless of id. Existing
    columns with the output names are overwritten and all others are preserved. Empty input
    produces an empty result.
    """

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = model.encode(texts)
        return (
            [ids, pc.equal(model.decode(ids), texts.fill_null(""))] if verify else [ids]
        )

    columns_ddl = (
        "token_ids array<int>, round_trip boolean" if verify else "token_ids array<int>"
    )
    documents = documents.withColumn("text", F.col("text").cast("string"))
    return _append_computed_columns(documents, "text", encode_batch, columns_ddl)


def decode(rows: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``token_ids`` into ``text``, overwriting any existing column of that name.

    Null and empty lists decode to an empty string. BOS and EOS tokens are omitted. Null and
    out-of-vocabulary ids decode as the unknown token, and invalid UTF-8 bytes become U+FFFD.
    """
    return _append_computed_columns(
        rows, "token_ids", lambda ids: [model.decode(ids)], "text string"
    )


def _append_computed_columns(
    rows: DataFrame,
    input_col: str,
    compute: Callable[[pa.Array], list[pa.Array]],
    columns_ddl: str,
) -> DataFrame:
    """Append the columns that ``compute`` derives from ``input_col``, one batch slice at a time."""
    new_fields = StructType.fromDDL(columns_ddl)
    rows = rows.drop(*new_fields.names)
    # Rename columns by position because mapInArrow cannot handle dotted or duplicate names.
    renamed = rows.toDF(*(f"column_{index}" for index in range(len(rows.columns))))
    schema = StructType([*renamed.schema, *new_fields])
    input_index = rows.columns.index(input_col)

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _split_batch(batch, input_index):
                arrays = [*batch_slice.columns, *compute(batch_slice[input_index])]
                yield pa.RecordBatch.from_arrays(arrays, schema.names)

    return renamed.mapInArrow(append_columns, schema).toDF(
        *rows.columns, *new_fields.names
    )


def _split_batch(batch: pa.RecordBatch, col_index: int) -> Iterator[pa.RecordBatch]:
    length_fn = (
        pc.list_value_length
        if pa.types.is_nested(batch[col_index].type)
        else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(batch[col_index]).fill_null(0).to_numpy(), dtype=np.int64)
        // SLICE_SIZE
    )
    _, starts, counts = np.unique(slice_ids, return_index=True, return_counts=True)
    return map(batch.slice, starts, counts)
