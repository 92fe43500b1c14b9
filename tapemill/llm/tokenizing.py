"""SentencePiece encoding and decoding of whole corpora, without a shuffle."""

from collections.abc import Callable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tapemill.llm.arrays import (
    build_binary_array,
    bounded,
    to_code_points,
    build_list_array,
    lengths_to_offsets,
    get_binary_buffers,
)
from tapemill.llm.columns import PassthroughColumns, sanitize_text
from tapemill.llm.pieces import SPACE_SYMBOL, PieceModel
from tapemill.llm.viterbi import ViterbiSegmenter

# Each task caches word segmentations and clears the cache once the words exceed this size.
WORD_CACHE_BYTES = 2**25

# Maximum characters per Viterbi batch, unless a single word is longer.
_BATCH_CHARACTERS = 2**17

_BYTES_PER_CODE_POINT = 4


def encode_texts(
    docs: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Add each text's piece `ids` and a `round_trip` flag: whether they decode to the same text.

    The ids match the SentencePiece library's, without BOS and EOS tokens. A round trip fails only
    where the model is lossy: a literal U+2581 decodes to a space, and some models normalise text or
    lack byte fallback.

    Null and empty texts produce no ids and round-trip as empty strings. Long texts and words are
    not truncated. Ties between unigram paths favour the longer last piece. Duplicate rows get
    identical results. Empty input produces empty output. The columns in `keep` (default: all) pass
    through unless they share a name with an output column.
    """
    encoder = Encoder(model)

    def encode_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        ids = encoder.encode(batch["text"].to_pylist())
        return [ids, pc.equal(decode(ids, model), batch["text"])]

    return PassthroughColumns(docs, keep, text=sanitize_text()).annotated(
        "ids ARRAY<INT>, round_trip BOOLEAN",
        encode_batch,
        partial(bounded, limit=2**21),
    )


def decode_ids(
    df: DataFrame, model: PieceModel, keep: Sequence[str] | None = None
) -> DataFrame:
    """Decode each row's `ids` into a `text` column.

    A null or empty list decodes to an empty string. Control ids are skipped, null or
    out-of-vocabulary ids map to the unknown piece, and invalid UTF-8 byte sequences decode to
    U+FFFD. Rows and columns are handled as in `encode_texts`.
    """
    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array().cast("array<long>"))
    return PassthroughColumns(df, keep, ids=ids).annotated(
        "text STRING",
        lambda batch: [decode(batch["ids"], model)],
        partial(bounded, sizes=lambda batch: batch["ids"].value_lengths().to_numpy()),
    )


def decode(ids: pa.ListArray, model: PieceModel) -> pa.Array:
    """Decode id lists by gathering all piece bytes at once and splitting at list boundaries."""
    flat_ids = ids.flatten().fill_null(model.unknown).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < model.none), flat_ids, model.unknown
    )
    data, offsets = get_binary_buffers(model.surfaces.take(flat_ids))
    encoded = build_binary_array(
        offsets[lengths_to_offsets(ids.value_lengths().to_numpy())], data
    ).to_pylist()
    prefix = b" " if model.dummy_prefix else b""
    texts = [text.removeprefix(prefix).decode(errors="replace") for text in encoded]
    return pa.array(texts, pa.string())


class Encoder:
    """Per-task text encoder that caches the segmentation of each distinct word.

    Texts are split into words wherever no piece can span two adjacent characters, so these
    boundaries cannot affect the segmentation.
    """

    def __init__(self, model: PieceModel):
        self._model = model
        self._forget()

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        code_points, offsets = to_code_points(list(map(self._normalize, texts)))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._model.may_join(code_points)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = build_binary_array(
            boundaries * _BYTES_PER_CODE_POINT, code_points
        ).dictionary_encode()
        pieces = self._pieces_of(words.dictionary).take(words.indices)
        offsets = pieces.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        return self._without_repeated_unknowns(offsets, pieces.flatten().to_numpy())

    @cached_property
    def _segmenter(self) -> ViterbiSegmenter:
        return ViterbiSegmenter(self._model)

    @cached_property
    def _normalize(self) -> Callable[[str], str]:
        if self._model.rewriting_file:
            return SentencePieceProcessor(
                model_proto=self._model.rewriting_file
            ).normalize
        prefix = SPACE_SYMBOL if self._model.dummy_prefix else ""
        return lambda text: text and prefix + text.replace(" ", SPACE_SYMBOL)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_binary())
        self._pieces = pa.array([], pa.list_(pa.int32()))

    def _pieces_of(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes > WORD_CACHE_BYTES:
            self._forget()

        # Look up cached words in the input, rather than the reverse, to build a smaller hash table.
        input_indices = pc.index_in(self._words, words).fill_null(len(words)).to_numpy()
        cache_indices = np.full(len(words) + 1, -1)
        cache_indices[input_indices] = np.arange(len(self._words))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        misses = misses[
            np.argsort(pc.binary_length(words).to_numpy()[misses], kind="stable")
        ]
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        uncached_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, uncached_words])
        self._pieces = pa.concat_arrays([self._pieces, *self._search(uncached_words)])
        return self._pieces.take(cache_indices[:-1])

    def _search(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Yield piece ids in batches of equal-length words. `words` must be sorted by length."""
        data, offsets = get_binary_buffers(words)
        sizes, first_indices, counts = np.unique(
            np.diff(offsets), return_index=True, return_counts=True
        )
        for length, first, count in zip(
            sizes // _BYTES_PER_CODE_POINT, first_indices, counts
        ):
            code_points = data[offsets[first] : offsets[first + count]].view(np.uint32)
            if length == 1:
                yield self._characters(code_points)
                continue
            num_batches = min(len(code_points) // _BATCH_CHARACTERS + 1, count)
            for batch in np.array_split(
                code_points.reshape(count, length), num_batches
            ):
                ids, lengths = self._segmenter.split(batch)
                yield build_list_array(lengths_to_offsets(lengths), ids)

    def _characters(self, code_points: np.ndarray) -> pa.ListArray:
        """Encode single-character words, which include all out-of-vocabulary characters."""
        ids = list(map(self._model.character_ids, map(chr, code_points)))
        return pa.array(ids, pa.list_(pa.int32()))

    def _without_repeated_unknowns(
        self, offsets: np.ndarray, ids: np.ndarray
    ) -> pa.ListArray:
        """Collapse consecutive unknown pieces into one if the model has no byte fallback."""
        if self._model.byte_ids:
            return build_list_array(offsets, ids)
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._model.unknown) | (
            ids[:-1] != self._model.unknown
        )
        keep_mask[offsets] = True
        return build_list_array(
            lengths_to_offsets(keep_mask)[offsets], ids[keep_mask[:-1]]
        )
