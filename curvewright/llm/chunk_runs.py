"""Merge each document's duplicate chunks into runs and identify the windows left unresolved."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curvewright.llm import arrays
from curvewright.llm.chunking import (
    TEXT_TAG_STRIDE,
    Windows,
    chunk_digests,
    chunk_positions,
    split_into_chunks,
)
from curvewright.llm.texts import Texts

TRACES_SCHEMA = """
    doc_id bigint,
    runs array<struct<start: int, end: int, source_id: bigint, shift: int>>,
    open_blocks array<struct<
        block: bigint, anchor: bigint, starts: array<int>, ends: array<int>, digests: array<bigint>
    >>
"""


def trace_repeats(
    window_words: int,
    radius: int,
    doc_ids: pa.Array,
    strings: pa.Array,
    shared: pa.Array,
) -> dict:
    """Build ``TRACES_SCHEMA`` columns from texts and their ``shared`` chunks' first occurrences.

    A run covers the complete windows within consecutive chunks that also occur in a single earlier
    document, offset there by ``shift`` bytes. A window is unique if it has an interior chunk found
    in no other document. All other windows are unresolved and returned in ``open_blocks``: each
    may be either a duplicate or a first occurrence.
    """
    chunks = split_into_chunks(Texts.of(strings), radius)
    chunk_rows = arrays.parent_indices(chunks.counts)
    digests = chunk_digests(chunks, radius)
    positions = chunk_positions(chunks, digests)
    shared_chunks = shared.flatten()
    shared_idx = (
        pc.index_in(digests, shared_chunks.field("digest")).fill_null(-1).to_numpy()
    )
    source_ids, source_positions = (
        np.append(shared_chunks.field(f), 0)[shared_idx] for f in ("source_id", "place")
    )
    is_duplicate = (shared_idx >= 0) & (source_ids < doc_ids.to_numpy()[chunk_rows])
    run_ids = np.cumsum(
        _any_change_mask(
            chunk_rows, is_duplicate, source_ids, source_positions - positions
        )
    )

    windows = Windows.of(chunks, window_words, radius)
    first_chunk = np.searchsorted(chunks.ends, windows.spans.starts, "right")
    last_chunk = np.searchsorted(chunks.ends, windows.spans.ends)
    window_rows = chunk_rows[first_chunk]
    text_offsets = chunks.texts.offsets[chunk_rows[first_chunk]]
    starts = windows.spans.starts - text_offsets
    ends = windows.spans.ends - text_offsets

    in_run = is_duplicate[first_chunk] & (run_ids[first_chunk] == run_ids[last_chunk])
    is_boundary = _any_change_mask(in_run, run_ids[first_chunk])
    is_run_start = in_run & is_boundary
    is_run_end = in_run & np.roll(is_boundary, -1)
    runs = arrays.to_struct_array(
        start=starts[is_run_start],
        end=ends[is_run_end],
        source_id=source_ids[first_chunk[is_run_start]],
        shift=(source_positions % TEXT_TAG_STRIDE - positions % TEXT_TAG_STRIDE)[
            first_chunk[is_run_start]
        ],
    )

    unshared_prefix_sum = arrays.lengths_to_offsets(shared_idx < 0)
    is_unresolved = ~in_run & (
        unshared_prefix_sum[windows.low] == unshared_prefix_sum[windows.high]
    )
    # Windows in a block share an anchor. Block size is capped so the first and last overlap.
    anchors = windows.anchors(digests)
    buckets = arrays.concat_ranges(0, windows.spans.counts) // window_words
    is_block_start = is_unresolved & _any_change_mask(
        is_unresolved, window_rows, anchors, buckets
    )
    block_sizes = np.bincount(np.cumsum(is_block_start)[is_unresolved] - 1)
    blocks = arrays.to_struct_array(
        block=(
            positions[first_chunk] - chunks.starts[first_chunk] + windows.spans.starts
        )[is_block_start],
        anchor=anchors[is_block_start],
        starts=arrays.to_list_array(starts[is_unresolved], block_sizes),
        ends=arrays.to_list_array(ends[is_unresolved], block_sizes),
        digests=arrays.to_list_array(windows.digests()[is_unresolved], block_sizes),
    )
    return {
        "doc_id": doc_ids,
        "runs": arrays.group_by_parent(runs, window_rows[is_run_start], len(strings)),
        "open_blocks": arrays.group_by_parent(
            blocks, window_rows[is_block_start], len(strings)
        ),
    }


def _any_change_mask(*sequences: np.ndarray) -> np.ndarray:
    return np.logical_or.reduce([arrays.run_start_mask(values) for values in sequences])
