"""Removes passages that already occurred earlier in the corpus, by merging suffix indexes.

A *window* is a string of ``window`` bytes. One suffix array over the corpus would fit no task, so
the work is split by content instead:

1. A window's *anchor* is its substring of a fixed shorter length that has the smallest hash, so
   equal windows have equal anchors. Consecutive windows with one anchor form a *piece*.
2. Copies of a piece are folded into the first, like the phrases of a prefix-free parse. Pieces
   whose anchor no other piece has can share no window and need no index. Only hashes move here.
3. All other pieces are dealt to buckets by anchor, and to shards within a bucket. One set of tasks
   builds each shard's Burrows-Wheeler transform. Another merges the transforms of a bucket by
   interleave refinement, which yields the intervals of suffixes that start with the same window.

The pieces of an anchor that is too frequent for one bucket are cut again with longer anchors, which
tell them apart by their context. So no group grows with the corpus, and none is left out.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    isnull,
    lag,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from billfold.llm import arrays, bwt
from billfold.llm.runtime import (
    DOCUMENT_KEY,
    document_key,
    map_by_bytes,
    stored,
    stores_result,
    unwrap_struct,
    to_utf8_bytes,
)
from billfold.operators.joins import null_safe_join, union_all
from billfold.operators.partitions import repartition_for_compute

_LOCATION_COLUMNS = [*DOCUMENT_KEY, "start"]
_LOCATION_SCHEMA = "document long, variant long, start int"
_SHARDS_PER_BUCKET = 4
# The anchor lengths to go through, as shares of a window.
_ANCHOR_SHARES = (0.32, 0.8, 1)


def remove_repeats(
    docs: DataFrame, window: int = 100, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """Add the ``spans`` of each text that repeat earlier text, and the ``kept`` bytes around them.

    A byte is removed if a string of ``window`` bytes covers it that also starts earlier: in a
    document with a smaller ``doc_id``, or further left in the same one. Matches never cross
    documents and are judged on the input. ``spans`` lists the maximal removed runs as byte offsets
    ``(start, stop)``. They may cut through a character, so ``kept`` is binary.

    Every row is returned, and columns named like the added ones are replaced. A null text is empty.
    A null id comes last. Rows equal in id and text count as one document and get the same result;
    different texts under one id are ordered by their hash. ``bucket_bytes`` bounds a task's memory,
    at about a hundred times that size, and never changes the result.
    """
    found = _with_removal_ranges(docs, window, bucket_bytes)
    cut = arrow_udf(
        _remove_spans, "struct<spans array<struct<start int, stop int>>, kept binary>"
    )
    found = found.select(
        "row", cut(to_utf8_bytes("row.text"), "starts", "stops").alias("cut")
    )
    return unwrap_struct(found.select("row", "cut.*"), "row", "spans", "kept")


def deduplicate_passages(
    docs: DataFrame, window: int = 100, bucket_bytes: int = 1 << 20
) -> DataFrame:
    """The documents with their repeated passages cut out of ``text``, and ``n_chars`` set to match.

    What a cut leaves of a character goes too. Documents with nothing left are dropped, while those
    that lose nothing, null and empty ones among them, stay as they are. Other columns are kept.
    """
    cut = _with_removal_ranges(docs, window, bucket_bytes)
    untouched = isnull("starts")
    whole = col("row.text")
    shorten = arrow_udf(_remove_spans_and_decode, "string")
    content = to_utf8_bytes(when(~untouched, whole))
    text = when(untouched, whole).otherwise(shorten(content, "starts", "stops"))
    # Behind a generator, the cutting is not copied into the filter below and run twice.
    left = cut.select(
        "row", untouched.alias("untouched"), explode(array(text)).alias("text")
    )
    columns = {name: col("row")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = when(col("untouched"), columns["n_chars"]).otherwise(
            length
        )
    return left.filter("untouched OR text != ''").select(
        *(column.alias(name) for name, column in columns.items())
    )


def _with_removal_ranges(docs: DataFrame, window: int, bucket_bytes: int) -> DataFrame:
    """Each ``row`` with the ``starts`` and ``stops`` of what it loses; null if that is nothing."""
    texts = docs.select(
        *document_key(), lit(0).alias("start"), to_utf8_bytes("text").alias("content")
    )
    rows = docs.select(struct("*").alias("row"), *document_key())
    return null_safe_join(
        rows, _find_repeated_ranges(texts, window, bucket_bytes), DOCUMENT_KEY
    )


def _group_ranges_by_document(
    ranges: DataFrame, keys: list[str], *more: str
) -> DataFrame:
    """One row of lists per text. A list has fewer entries than the text has bytes."""
    fields = ["start", "stop", *more]
    lists = ranges.groupBy(*keys).agg(collect_list(struct(*fields)).alias("ranges"))
    return lists.select(
        *keys, *(col("ranges")[name].alias(f"{name}s") for name in fields)
    )


@stores_result
def _find_repeated_ranges(
    texts: DataFrame, window: int, bucket_bytes: int
) -> DataFrame:
    """Per document, the ``starts`` and ``stops`` of ranges that cover all its repeated windows."""
    if window < 1:
        raise ValueError("A window has at least one byte.")
    ranges, to_index, index_bytes = [], [], 0
    for anchor_bytes in sorted({math.ceil(window * share) for share in _ANCHOR_SHARES}):
        pieces = stored(_find_shared_chunks(texts, window, anchor_bytes))
        ranges.append(pieces.filter("is_copy").select(*_LOCATION_COLUMNS, "stop"))
        contested = pieces.filter("NOT is_copy")
        sizes = contested.groupBy("anchor").agg(
            F.sum(col("stop") - col("start")).alias("size")
        )
        crowded = col("size") > bucket_bytes // 2
        total, crowded_total = sizes.agg(
            F.sum("size"), F.sum(when(crowded, sizes.size))
        ).first()
        if not total:
            break
        marked = sizes.filter(crowded).select("anchor", lit(True).alias("crowded"))
        fetched = stored(
            null_safe_join(_with_content(contested, texts), marked, ["anchor"])
        )
        to_index.append(fetched.filter("crowded IS NULL"))
        index_bytes += total - (crowded_total or 0)
        if not crowded_total:
            break
        texts = fetched.filter("crowded").select(*_LOCATION_COLUMNS, "content")
    if index_bytes:
        shards = _build_shard_transforms(
            union_all(to_index), math.ceil(index_bytes / bucket_bytes)
        )
        buckets = repartition_for_compute(shards, "bucket").groupBy("bucket")
        schema = f"{_LOCATION_SCHEMA}, stop int"
        ranges.append(
            buckets.applyInArrow(
                lambda rows: _find_repeats_in_bucket(rows, window), schema
            )
        )
    return _group_ranges_by_document(union_all(ranges), DOCUMENT_KEY)


def _find_shared_chunks(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """The pieces that copy an earlier one, and the others whose anchor a different piece has too.

    A route gets at most one row from each batch of texts, however frequent its anchor or piece.
    """
    schema = (
        f"{_LOCATION_SCHEMA}, stop int, origin int, route long, fingerprint long,"
        " known_copy boolean, contested_anchor long"
    )
    describe = partial(_fingerprint_chunks, window=window, anchor_bytes=anchor_bytes)
    long_enough = texts.filter(F.length("content") >= window)
    ordered = Window.partitionBy("route").orderBy("fingerprint", *_LOCATION_COLUMNS)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def unchanged(name: str) -> Column:
        return lag(name).over(ordered).eqNullSafe(col(name))

    seen = col("known_copy") | unchanged("fingerprint")
    listed_twice = unchanged("start") & unchanged("document") & unchanged("variant")
    contested = F.max("contested_anchor").over(whole).isNotNull() | (
        F.min("fingerprint").over(whole) != F.max("fingerprint").over(whole)
    )
    return (
        map_by_bytes(long_enough, "content", describe, schema)
        .select(
            *_LOCATION_COLUMNS,
            "stop",
            "origin",
            when(~seen, coalesce("contested_anchor", "route")).alias("anchor"),
            seen.alias("is_copy"),
            (~listed_twice & (seen | contested)).alias("matters"),
        )
        .filter("matters")
        .drop("matters")
    )


def _fingerprint_chunks(
    texts: pa.RecordBatch, window: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Hash the pieces of a batch and settle what the batch itself shows.

    One piece per anchor is routed by the anchor, to meet those of other batches. Further distinct
    pieces are routed by their fingerprint, and copies by their place.
    """
    texts = texts.sort_by([(name, "ascending") for name in _LOCATION_COLUMNS])
    texts = texts.filter(
        arrays.changes(*(texts[name].to_numpy() for name in _LOCATION_COLUMNS))
    )
    data, offsets = arrays.flatten_binary(texts["content"])
    starts, lengths, anchor_starts = _split_at_anchors(
        data, offsets, window, anchor_bytes
    )
    anchors = arrays.hash_spans(data, anchor_starts, np.full(len(starts), anchor_bytes))
    prints = arrays.hash_spans(data, starts, lengths)
    order = np.lexsort((prints, anchors))
    starts, lengths, anchors, prints = (
        each[order] for each in (starts, lengths, anchors, prints)
    )

    text = np.searchsorted(offsets, starts, "right") - 1
    document, variant, origin = (
        texts[name].to_numpy()[text] for name in _LOCATION_COLUMNS
    )
    start = starts - offsets[text] + origin
    leads = arrays.changes(anchors)
    distinct = arrays.changes(anchors, prints)
    heads, sizes = arrays.find_runs(leads)
    contested = distinct & np.repeat(prints[heads] != prints[heads + sizes - 1], sizes)
    place = arrays.mix64(
        arrays.mix64((document ^ variant).view(np.uint64)) + start.view(np.uint64)
    )
    route = np.select([leads, distinct], [anchors, anchors + prints], place)
    return pa.record_batch(
        {
            "document": document,
            "variant": variant,
            "start": start.astype(np.int32),
            "stop": (start + lengths).astype(np.int32),
            "origin": origin,
            "route": route.view(np.int64),
            "fingerprint": (prints * distinct).view(np.int64),
            "known_copy": ~distinct,
            "contested_anchor": pa.array(anchors.view(np.int64), mask=~contested),
        }
    )


def _split_at_anchors(
    data: np.ndarray,
    offsets: np.ndarray,
    window: int,
    anchor_bytes: int,
    stretch: int = 1 << 17,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The start, the length and the anchor's start of each piece of texts that fill a window."""
    count = len(data) - window + 1
    anchor_at = np.empty(count, np.int32)
    for first in range(0, count, stretch):
        part = data[first : first + stretch + window - 1]
        anchor_at[first : first + stretch] = first + _find_anchor_starts(
            part, window, anchor_bytes
        )
    past_last = offsets[1:] - window + 1
    marks = arrays.changes(anchor_at)
    marks[offsets[:-1]] = marks[past_last[:-1]] = True
    starts, windows = arrays.find_runs(marks)
    inside = starts < past_last[np.searchsorted(offsets, starts, "right") - 1]
    return starts[inside], windows[inside] + window - 1, anchor_at[starts[inside]]


def _find_anchor_starts(data: np.ndarray, window: int, anchor_bytes: int) -> np.ndarray:
    """For each window, where its substring with the smallest hash starts; the leftmost on a tie."""
    count = len(data) - anchor_bytes + 1
    low_half = np.uint64(0xFFFFFFFF)
    chunks = arrays.mix64(
        arrays.sliding_uint64(data) << np.uint64(8 * max(8 - anchor_bytes, 0))
    )
    keys = np.zeros(count, np.uint64)
    for shift in [*range(0, anchor_bytes - 8, 8), max(anchor_bytes - 8, 0)]:
        keys += chunks[shift : shift + count]
        keys *= arrays.GOLDEN_GAMMA
    keys = (keys & ~low_half) | np.arange(count, dtype=np.uint64)
    covered, choices = 1, window - anchor_bytes + 1
    while covered < choices:
        step = min(covered, choices - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & low_half).view(np.int64)


def _with_content(pieces: DataFrame, texts: DataFrame) -> DataFrame:
    """Cut the pieces' bytes out of their texts, each of which is fetched once."""
    keys = [*DOCUMENT_KEY, "origin"]
    wanted = _group_ranges_by_document(pieces, keys, "anchor")
    found = wanted.join(
        texts.withColumnRenamed("start", "origin"), keys
    ).dropDuplicates(keys)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        data, offsets = arrays.flatten_binary(batch["content"])
        starts, lists = arrays.flatten_lists(batch["starts"])
        lengths = arrays.flatten_lists(batch["stops"])[0] - starts
        text = arrays.parent_indices(np.diff(lists))
        first = (offsets[:-1] - batch["origin"].to_numpy())[text] + starts
        content = data[np.repeat(first, lengths) + arrays.positions_in_row(lengths)]
        return pa.record_batch(
            {name: batch[name].take(text) for name in DOCUMENT_KEY}
            | {
                "start": starts,
                "anchor": batch["anchors"].flatten(),
                "content": arrays.to_binary_array(
                    content, arrays.lengths_to_offsets(lengths)
                ),
            }
        )

    return map_by_bytes(
        found, "content", cut, f"{_LOCATION_SCHEMA}, anchor long, content binary"
    )


def _build_shard_transforms(pieces: DataFrame, buckets: int) -> DataFrame:
    """One row per shard, with its transform and the places of its pieces but without their text."""

    def build(shard: pa.Table) -> pa.Table:
        (batch,) = shard.combine_chunks().to_batches()
        built = bwt.transform(*arrays.flatten_binary(batch["content"]))
        lists = {"whole": built.whole} | {
            name: batch[name] for name in _LOCATION_COLUMNS
        }
        return pa.table(
            {"bucket": batch["bucket"][:1], "before": [built.before.tobytes()]}
            | {
                name: arrays.to_list_array(each, [0, len(batch)])
                for name, each in lists.items()
            }
        )

    bucket = pmod("anchor", lit(buckets))
    shard = bucket * _SHARDS_PER_BUCKET + pmod(
        xxhash64(*_LOCATION_COLUMNS), lit(_SHARDS_PER_BUCKET)
    )
    dealt = pieces.select(
        *_LOCATION_COLUMNS, "content", bucket.alias("bucket"), shard.alias("shard")
    )
    schema = (
        "bucket long, before binary, whole array<int>,"
        " document array<long>, variant array<long>, start array<int>"
    )
    return (
        repartition_for_compute(dealt, "shard")
        .groupBy("shard")
        .applyInArrow(build, schema)
    )


def _find_repeats_in_bucket(shards: pa.Table, window: int) -> pa.Table:
    """Merge a bucket's transforms, and report all but the first window of each interval."""
    transforms = [
        bwt.BurrowsWheelerTransform(
            np.frombuffer(before.as_buffer(), np.uint8), whole.values.to_numpy()
        )
        for before, whole in zip(shards["before"], shards["whole"], strict=True)
    ]
    suffixes = bwt.merge(transforms, window)
    positions, interval = bwt.find_repeated_intervals(suffixes.common, window)
    piece = suffixes.string[positions]
    document, variant, start = (
        arrays.flatten_lists(shards[name])[0] for name in _LOCATION_COLUMNS
    )

    in_order = np.lexsort((variant, document))
    opens = arrays.changes(document[in_order], variant[in_order])
    text = np.empty(len(in_order), np.int64)
    text[in_order] = np.cumsum(opens) - 1
    piece_stop = start + np.bincount(suffixes.string) - 1
    place = (text[piece] << 32) | (piece_stop[piece] - suffixes.length[positions])
    earliest = np.full(len(place), np.iinfo(np.int64).max)
    np.minimum.at(earliest, interval, place)

    later = np.sort(place[place > earliest[interval]])
    heads, sizes = arrays.find_runs(arrays.changes(later - np.arange(len(later))))
    owner = in_order[opens][later[heads] >> 32]
    first = later[heads].astype(np.int32)
    stop = (first + sizes + window - 1).astype(np.int32)
    return pa.table(
        [document[owner], variant[owner], first, stop], [*_LOCATION_COLUMNS, "stop"]
    )


def _remove_spans(content: pa.Array, starts: pa.Array, stops: pa.Array) -> pa.Array:
    """Unite each text's ranges into maximal spans and remove them."""
    parts = arrays.slice_by_bytes(content, 1 << 22)
    return pa.concat_arrays(
        [
            _remove_spans_in_slice(content[part], starts[part], stops[part])
            for part in parts
        ]
    )


def _remove_spans_in_slice(
    content: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    data, offsets = arrays.flatten_binary(content)
    begins, lists = arrays.flatten_lists(starts)
    owner = arrays.parent_indices(np.diff(lists)) << 32
    begins = np.sort(owner | begins)
    ends = np.sort(owner | arrays.flatten_lists(stops)[0])
    heads, sizes = arrays.find_runs(begins > np.append(-1, ends)[:-1])
    text = begins[heads] >> 32
    begins = begins[heads].astype(np.int32)
    ends = ends[heads + sizes - 1].astype(np.int32)

    edges = np.column_stack([offsets[text] + begins, offsets[text] + ends]).ravel()
    stretches = np.diff(edges, prepend=0, append=len(data))
    kept = data[np.repeat(np.arange(len(stretches)) % 2 == 0, stretches)]
    span_offsets = np.searchsorted(text, np.arange(len(offsets)))
    kept_offsets = offsets - arrays.lengths_to_offsets(ends - begins)[span_offsets]
    spans = pa.StructArray.from_arrays([begins, ends], ["start", "stop"])
    columns = [
        arrays.to_list_array(spans, span_offsets),
        arrays.to_binary_array(kept, kept_offsets),
    ]
    return pa.StructArray.from_arrays(columns, ["spans", "kept"])


def _remove_spans_and_decode(
    content: pa.Array, starts: pa.Array, stops: pa.Array
) -> pa.Array:
    """Decode the stretches between cuts one by one, so that two remnants never form a character."""

    def decode(data: bytes, cuts: list[dict[str, int]]) -> str:
        stretches, removed, position = [], 0, 0
        for cut in cuts:
            stretches.append(data[position : cut["start"] - removed])
            position, removed = (
                cut["start"] - removed,
                removed + cut["stop"] - cut["start"],
            )
        return "".join(
            each.decode(errors="ignore") for each in [*stretches, data[position:]]
        )

    results = (result.as_py() for result in _remove_spans(content, starts, stops))
    return pa.array(
        [decode(result["kept"], result["spans"]) for result in results], pa.string()
    )
