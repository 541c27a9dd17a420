"""BPE encoding by tree concatenation, and decoding.

Each text is recursively split in half, ignoring word boundaries, until its leaves are short enough.
The leaves are encoded in parallel, then adjacent segments are merged bottom-up: a window around
each boundary is re-encoded and doubled until its tokens exactly match those on both sides.

Token ids are packed into one binary value per document, four little-endian bytes each, which is
the format that training code memory-maps. ``unpack_ids`` converts it to an array column.
"""

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortkit.llm.support.arrays import (
    byte_array,
    byte_parts,
    list_array,
    lengths_to_offsets,
)
from cohortkit.llm.support.corpus import (
    chunked_udf,
    map_batches,
    map_chunks,
    text_digest,
    sanitize_text,
)
from cohortkit.llm.support.vocabulary import encoder_for, broadcast_tokenizer

ID_TYPE = np.dtype("<u4")
LEAF_CHARS = 1 << 14

# Characters initially taken from each side of a boundary; longer than any special token.
INITIAL_WINDOW_RADIUS = 128
# Consecutive tokens that must match; pre-tokenization rules look ahead only a few characters.
MIN_MATCHING_TOKENS = 8


class EncodedSegment(NamedTuple):
    """A text segment and its token ids when encoded in isolation."""

    text: str
    ids: np.ndarray


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    leaf_chars: int = LEAF_CHARS,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize documents and return ``doc_id``, ``ids`` and ``n_tokens``.

    The ids exactly match the tokenizers library's encoding of the full text. Each input row yields
    one output row, including duplicates and rows with a null ``doc_id``. Null or empty text has no
    tokens. Texts of up to ``leaf_chars`` characters form a single leaf and are encoded in their
    input partition; only the leaves of longer texts are shuffled. Setting ``decoded`` adds a column
    of that name with the output of ``decode``, avoiding a second Python worker per task.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    schema = "doc_id long, ids binary, n_tokens long" + ", decoded string" * decoded

    def build_batch(
        doc_ids: pa.Array, offsets: np.ndarray, ids: np.ndarray
    ) -> pa.RecordBatch:
        columns = {
            "doc_id": doc_ids,
            "ids": pack_ids(offsets, ids),
            "n_tokens": np.diff(offsets),
        }
        if decoded:
            columns["decoded"] = _get_decoder(definition.value)(
                list_array(offsets, ids)
            )
        return pa.record_batch(columns)

    def encode_short_texts(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield build_batch(
            chunk["doc_id"], *encoder_for(definition.value).encode_all(chunk["text"])
        )

    def merge_leaves(trees: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        encode_text = encoder_for(definition.value).encode
        ids = [
            merge_segments(_leaves_to_segments(leaves.as_py()), encode_text).ids
            for leaves in trees["leaves"]
        ]
        merged = build_batch(
            trees["doc_id"], lengths_to_offsets([*map(len, ids)]), np.concatenate(ids)
        )
        yield merged.append_column("copies", trees["copies"])

    df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    is_leaf = F.length("text") <= leaf_chars
    trees = _encode_leaves(df.filter(~is_leaf), definition, leaf_chars)
    long_texts = map_batches(trees, merge_leaves, f"{schema}, copies long")
    exploded = long_texts.withColumn("copies", F.explode(F.expr("sequence(1, copies)")))
    return map_chunks(df.filter(is_leaf), encode_short_texts, schema).union(
        exploded.drop("copies")
    )


def decode(ids: Column | str, tokenizer_path: str) -> Column:
    """Decode packed token ids as the tokenizers library does, keeping special tokens.

    Null input yields an empty string.
    """
    definition = broadcast_tokenizer(SparkSession.active(), tokenizer_path)
    decode_udf = chunked_udf(
        lambda packed: _get_decoder(definition.value)(_unpack_id_lists(packed)),
        "string",
    )
    return decode_udf(F.coalesce(ids, F.lit(b"")))


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an integer array. Null input yields an empty array."""
    unpack_udf = chunked_udf(
        lambda packed: _unpack_id_lists(packed).cast(pa.list_(pa.int32())), "array<int>"
    )
    return unpack_udf(F.coalesce(ids, F.lit(b"")))


def pack_ids(offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
    """Pack token ids into one binary value per document."""
    return byte_array(
        offsets * ID_TYPE.itemsize, ids.astype(ID_TYPE, copy=False), pa.binary()
    )


def split_into_leaves(text: str, leaf_chars: int) -> list[str]:
    """Split text into leaves, keeping combining marks with their base letter for normalization."""
    if len(text) <= leaf_chars:
        return [text]
    positions = range(max(1, len(text) // 2), len(text))
    split_at = next(
        (i for i in positions if not unicodedata.category(text[i]).startswith("M")),
        None,
    )
    return (
        [text]
        if split_at is None
        else split_into_leaves(text[:split_at], leaf_chars)
        + split_into_leaves(text[split_at:], leaf_chars)
    )


def merge_segments(
    segments: Sequence[EncodedSegment], encode_text: Callable[[str], np.ndarray]
) -> EncodedSegment:
    """Recursively merge adjacent segments into the encoding of their concatenated text."""
    if len(segments) == 1:
        return segments[0]
    left = merge_segments(segments[: len(segments) // 2], encode_text)
    right = merge_segments(segments[len(segments) // 2 :], encode_text)
    radius = INITIAL_WINDOW_RADIUS
    while (ids := _try_splice(left, right, radius, encode_text)) is None:
        radius *= 2
    return EncodedSegment(left.text + right.text, ids)


def _try_splice(
    left: EncodedSegment,
    right: EncodedSegment,
    radius: int,
    encode_text: Callable[[str], np.ndarray],
) -> np.ndarray | None:
    """Return the merged ids if the re-encoded boundary window matches both segments, else None."""
    tail = left.text[-radius:]
    head = right.text[:radius]
    window_ids = encode_text(tail + head)
    left_splice = _find_splice_point(
        left.ids, encode_text(tail), window_ids, tail == left.text
    )
    right_splice = _find_splice_point(
        right.ids[::-1], encode_text(head)[::-1], window_ids[::-1], head == right.text
    )
    if left_splice is None or right_splice is None:
        return None
    (keep_left, skip_left), (keep_right, skip_right) = left_splice, right_splice
    middle = window_ids[skip_left : len(window_ids) - skip_right]
    return np.concatenate(
        [left.ids[:keep_left], middle, right.ids[len(right.ids) - keep_right :]]
    )


def _find_splice_point(
    segment_ids: np.ndarray,
    overlap_ids: np.ndarray,
    window_ids: np.ndarray,
    covers_segment: bool,
) -> tuple[int, int] | None:
    """Return how many segment ids to keep and window ids to skip, or None if too few match.

    All three arrays are ordered toward the boundary. ``overlap_ids`` encodes the segment's part of
    the window in isolation. It starts where the window starts and ends where the segment ends, so
    it aligns the two without character offsets.
    """
    if covers_segment:
        return 0, 0
    prefix_length = _common_prefix_length(overlap_ids, window_ids)
    suffix_length = _common_prefix_length(overlap_ids[::-1], segment_ids[::-1])
    if prefix_length + suffix_length - len(overlap_ids) < MIN_MATCHING_TOKENS:
        return None
    return len(segment_ids) - len(overlap_ids) + prefix_length, prefix_length


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    return int(np.argmax(np.append(first[:length] != second[:length], True)))


def _encode_leaves(df: DataFrame, definition: Broadcast, leaf_chars: int) -> DataFrame:
    """Return each distinct row's occurrence count (``copies``) and ordered, encoded ``leaves``."""

    def split_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [split_into_leaves(text, leaf_chars) for text in texts.to_pylist()]
        )

    def encode_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = pack_ids(*encoder_for(definition.value).encode_all(chunk["text"]))
        yield chunk.append_column("ids", ids)

    leaf_cols = F.posexplode(chunked_udf(split_texts, "array<string>")("text")).alias(
        "place", "text"
    )
    # A single shuffle both deduplicates rows and distributes each text's leaves across tasks.
    leaves = (
        df.select("doc_id", text_digest().alias("tree"), "text")
        .select("doc_id", "tree", leaf_cols)
        .groupBy("doc_id", "tree", "place", "text")
        .agg(F.count("*").alias("copies"))
    )
    sorted_leaves = F.array_sort(F.collect_list(F.struct("place", "text", "ids")))
    return (
        map_chunks(
            leaves, encode_chunk, f"{leaves.schema.toNullable().toDDL()}, ids binary"
        )
        .groupBy("doc_id", "tree", "copies")
        .agg(sorted_leaves.alias("leaves"))
    )


def _leaves_to_segments(leaves: list[dict]) -> list[EncodedSegment]:
    return [
        EncodedSegment(leaf["text"], np.frombuffer(leaf["ids"], ID_TYPE))
        for leaf in leaves
    ]


def _unpack_id_lists(packed: pa.Array) -> pa.ListArray:
    offsets, data = byte_parts(packed)
    return list_array(offsets // ID_TYPE.itemsize, data.view(ID_TYPE))


@lru_cache(maxsize=1)
def _get_decoder(definition: str) -> Callable[[pa.ListArray], pa.Array]:
    tokenizer = encoder_for(definition).tokenizer
    if tokenizer.decoder:
        decode_ids = partial(tokenizer.decode, skip_special_tokens=False)
        return lambda id_lists: pa.array(
            [decode_ids(ids.as_py()) for ids in id_lists], pa.string()
        )
    # A tokenizer without a decoder joins the raw tokens with spaces.
    tokens = pa.array(
        map(tokenizer.id_to_token, range(tokenizer.get_vocab_size())), pa.string()
    )
    return lambda id_lists: pc.binary_join(
        list_array(id_lists.offsets, tokens.take(id_lists.values)), " "
    )
