"""Exact substring deduplication by distributed suffix sorting.

The full suffix array of the corpus is never built. Equal windows have equal anchors (see
`passages`), so it can be partitioned into one small array per anchor:

1. Count anchors without shuffling their text. An anchor that occurs once rules out all its windows.
2. Shuffle the remaining window runs by their anchor's `owner`, a partition key derived from a
   position in one of the documents containing the anchor. The runs of a long duplicate mostly
   share an owner, so they are shuffled as one passage.
3. In each task, sort the suffixes of the passages and emit every window but the first occurrences.

An anchor with too many windows for one task is salted across several owners. The first
occurrences at each of those owners are shuffled again, one record per window, by window hash.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swipesift.llm.batches import (
    Batches,
    Columns,
    ShuffleBatches,
    slice_by_bytes,
    shuffle_records,
    map_batches,
    with_computed_columns,
)
from swipesift.llm.passages import Passages, WindowRuns
from swipesift.llm.suffix_sort import PrefixHashes
from swipesift.llm.tables import to_utf8_bytes, document_order, unique_column_name
from swipesift.operators import arrays
from swipesift.operators.arrays import Ragged

_ANCHORS = "tag int, place long, version int, start int, n_windows int, kind byte"
_CANDIDATES = "place long, version int, start int, n_windows int, owner long"
_PASSAGES = (
    "owner long, place long, version long, start int, n_windows int, content binary"
)
_REPEATS = "place long, version long, start int, n_windows int"
_RESULT = (
    "n_removed long, n_spans long, removed_spans array<struct<start: long, end: long>>, "
    "kept_bytes binary, kept_text string"
)

_PLAIN, _PERIODIC, _SPLIT = range(3)
_OWNED_BYTES = 1024
_SORTED_BYTES = 1 << 18

# Sampling detects hot anchors, which are too frequent even to count in one task. It affects only
# partitioning, not results. The list is broadcast, so its size is capped.
_SAMPLE_SHARE = 1 / 256
_FLOOD_IN_SAMPLE = 16
_MAX_FLOODING_ANCHORS = 1_000_000


@dataclass(frozen=True)
class DedupSettings:
    """`min_bytes` is the window length. The other settings only affect how work is partitioned."""

    min_bytes: int = 100
    max_windows_per_anchor: int = 1 << 15
    corpus_bytes_per_bucket: int = 4 * 1024 * 1024
    max_unsorted_bytes: int = 16 * 1024 * 1024

    def __post_init__(self) -> None:
        # At about a kilobyte and above, some strings have hashes that collide under every base.
        if not 4 <= self.min_bytes <= 500:
            raise ValueError("min_bytes must lie between 4 and 500.")


def remove_repeats(
    docs: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Remove each byte of `text` covered by a `min_bytes` substring that also starts earlier.

    Earlier means at a smaller doc_id, or at a smaller offset in the same text. Substrings may
    overlap, never cross documents, and are matched against the original input. Adds or replaces
    `n_bytes`, `n_removed`, `n_spans`, the maximal `removed_spans` [start, end), the remaining
    `kept_bytes`, and `kept_text`, which also drops partial characters at span boundaries.

    All rows are preserved. Null text is treated as empty, and null ids sort last. Different texts
    with the same id are ordered by hash. Duplicate rows count as one document and share its result.
    """
    place, version = document_order()
    texts = docs.select(
        place.alias("place"), version.alias("version"), to_utf8_bytes().alias("content")
    )
    corpus_bytes = texts.agg(F.sum(F.octet_length("content"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    search = _DuplicateSearch(
        settings,
        max(4 * n_partitions, corpus_bytes // settings.corpus_bytes_per_bucket),
    )

    # Both joins below shuffle the documents by the same key, so Spark can reuse the first shuffle.
    join_key = unique_column_name(docs, "document")
    runs_col = unique_column_name(docs, "found")
    keyed = docs.withColumn(
        join_key, F.xxhash64(place, F.shiftright(version, 32).cast("int"))
    )

    candidate_run = F.struct("start", "n_windows", "owner")
    candidates = search.candidates(texts).groupBy(
        F.xxhash64("place", "version").alias(join_key)
    )
    candidate_docs = keyed.join(
        candidates.agg(F.collect_set(candidate_run).alias(runs_col)), join_key
    )
    candidate_docs = candidate_docs.select(
        place, version, to_utf8_bytes(), runs_col
    ).toDF(*texts.columns, "found")

    short_version = F.shiftright("version", 32).cast("int")
    duplicates = search.repeats(candidate_docs).groupBy(
        F.xxhash64("place", short_version).alias(join_key)
    )
    run = F.struct("start", "n_windows", "place", "version")
    joined = keyed.join(
        duplicates.agg(F.sort_array(F.collect_set(run)).alias(runs_col)),
        join_key,
        "left",
    )

    def remove_spans(*columns: pa.Array) -> Columns:
        return _remove_spans(*columns, settings.min_bytes)

    is_unchanged = F.isnull(runs_col)
    inputs = [
        F.when(is_unchanged, F.lit(b"")).otherwise(to_utf8_bytes()),
        place,
        version,
        F.col(runs_col),
    ]
    output_columns = {
        "n_bytes": F.octet_length(to_utf8_bytes()).cast("long"),
        "kept_bytes": F.when(is_unchanged, to_utf8_bytes()).otherwise(
            F.col("kept_bytes")
        ),
        "kept_text": F.when(is_unchanged, to_utf8_bytes().cast("string")).otherwise(
            F.col("kept_text")
        ),
    }
    deduplicated = with_computed_columns(joined, inputs, remove_spans, _RESULT)
    return deduplicated.withColumns(output_columns).drop(join_key, runs_col)


@dataclass(frozen=True)
class _DuplicateSearch:
    settings: DedupSettings
    n_buckets: int

    def candidates(self, texts: DataFrame) -> DataFrame:
        """Return the window runs whose anchor occurs more than once, with the anchor's owner.

        Runs carry only the upper 32 bits of their document's version. A run joined to the wrong
        document costs extra work, but cannot change results, which depend only on the bytes.
        """
        hot_anchors = texts.sparkSession.sparkContext.broadcast(
            self._flooding_anchors(texts)
        )

        def partition_anchors(batches: Batches) -> ShuffleBatches:
            for runs in self._anchors(batches):
                n_windows = hot_anchors.value.reindex(
                    runs["anchor"], fill_value=0
                ).to_numpy()
                salt, is_salted = self._split(runs, n_windows)
                anchors = arrays.mix64(runs["anchor"] + salt)
                kinds = np.where(is_salted, _SPLIT, runs["is_periodic"]).astype(np.int8)
                records = runs | {"tag": anchors.astype(np.int32), "kind": kinds}
                yield (anchors >> 32) % self.n_buckets, records

        return shuffle_records(
            texts, [partition_anchors], _ANCHORS, self._name_owners, _CANDIDATES
        )

    def repeats(self, candidate_docs: DataFrame) -> DataFrame:
        """Return the runs of duplicate windows among the candidates in each row's `found`."""
        stages = [self._send_passages, self._sort_at_owners]
        return shuffle_records(
            candidate_docs, stages, _PASSAGES, self._sort_last_windows, _REPEATS
        )

    def _flooding_anchors(self, texts: DataFrame) -> pd.Series:
        """Estimate the window count of each hot anchor from a sample."""
        sample = texts.sample(_SAMPLE_SHARE, seed=0)
        anchors = map_batches(sample, self._anchors, "anchor long, n_windows long")
        estimate = (F.sum("n_windows") / _SAMPLE_SHARE).cast("long").alias("estimate")
        counts = anchors.groupBy("anchor").agg(F.count("*").alias("n"), estimate)
        hot_anchors = counts.where(F.col("n") >= _FLOOD_IN_SAMPLE).orderBy(
            F.desc("estimate")
        )
        table = hot_anchors.limit(_MAX_FLOODING_ANCHORS).toArrow()
        return pd.Series(table["estimate"].to_numpy(), table["anchor"].to_numpy())

    def _split(
        self, runs: Columns, n_windows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's salt and whether its anchor, with `n_windows` windows, is salted.

        The number of salts is a power of two, so adjacent anchors mostly split the same way.
        """
        load_factor = np.maximum(
            n_windows / max(1, self.settings.max_windows_per_anchor), 1
        )
        n_salts = 1 << np.ceil(np.log2(load_factor)).astype(np.int64)
        block_key = _hash_documents(runs) + (runs["start"] >> 16)
        return arrays.mix64(block_key) & (n_salts - 1), n_salts > 1

    def _documents(self, batch: pa.RecordBatch) -> Passages:
        zeros = np.zeros(len(batch), np.int64)
        content = Ragged.from_binary(batch["content"])
        doc_keys = batch["place"].to_numpy(), batch["version"].to_numpy()
        return Passages(self.settings.min_bytes, zeros, *doc_keys, zeros, content)

    def _anchors(self, batches: Batches) -> Iterator[dict[str, np.ndarray]]:
        def locate_anchors(passages: Passages) -> dict[str, np.ndarray]:
            runs = passages.stretches()
            return runs._asdict() | _locate_runs(passages, WindowRuns(*runs[:3]))

        for documents in map(self._documents, slice_by_bytes(batches, "content")):
            if parts := list(
                map(locate_anchors, documents.in_slices(documents.whole()))
            ):
                runs = {
                    name: np.concatenate([part[name] for part in parts])
                    for name in parts[0]
                }
                yield runs | {"version": runs["version"] >> 32}

    def _name_owners(self, batches: Batches) -> Iterator[Columns]:
        """Assign each candidate run an owner key: odd for salted anchors, even otherwise."""
        bucket = pa.concat_batches(list(batches))
        order = np.argsort(bucket["tag"].to_numpy())
        runs = {name: bucket[name].to_numpy()[order] for name in bucket.schema.names}
        _, lengths = arrays.find_runs(arrays.mark_run_starts(runs["tag"]))
        is_candidate = np.repeat(lengths > 1, lengths) | (runs["kind"] != _PLAIN)
        runs = {name: values[is_candidate] for name, values in runs.items()}
        starts, lengths = arrays.find_runs(arrays.mark_run_starts(runs["tag"]))

        def aggregate_by_anchor(combine: np.ufunc, values: np.ndarray) -> np.ndarray:
            return np.repeat(combine.reduceat(values, starts, dtype=np.int64), lengths)

        # Order by document first, so adjacent anchors of a duplicate pick the same document.
        location = aggregate_by_anchor(
            np.minimum, _hash_documents(runs) << 24 | runs["start"] // _OWNED_BYTES
        )
        salt, is_salted = self._split(
            runs, aggregate_by_anchor(np.add, runs["n_windows"])
        )
        owners = arrays.mix64(arrays.mix64(location) + salt) << 1
        yield runs | {"owner": owners | (is_salted | (runs["kind"] == _SPLIT))}

    def _send_passages(self, batches: Batches) -> ShuffleBatches:
        for batch in slice_by_bytes(batches, "content"):
            documents = self._documents(batch)
            runs, owners = _merge_adjacent_runs(
                batch["found"], documents.whole().n_windows
            )
            yield self._addressed(
                _passages_to_records(replace(documents.excerpts(runs), owner=owners))
            )

    def _sort_at_owners(self, batches: Batches) -> ShuffleBatches:
        """Emit duplicates without text, and reshuffle first occurrences of salted anchors only."""
        for duplicates, first_seen in self._sorted(batches):
            doc_hashes = _hash_documents(duplicates)
            nulls = pa.nulls(len(duplicates["start"]))
            yield self._addressed(duplicates | {"owner": doc_hashes, "content": nulls})
            salted = WindowRuns(
                *(col[first_seen.owner % 2 == 1] for col in first_seen.whole())
            )
            for passages in first_seen.in_slices(salted, _SORTED_BYTES // 2):
                yield self._addressed(_passages_to_records(_explode_windows(passages)))

    def _sort_last_windows(self, batches: Batches) -> Iterator[Columns]:
        return (duplicates for duplicates, _ in self._sorted(batches))

    def _sorted(self, batches: Batches) -> Iterator[tuple[Columns, Passages]]:
        """Yield a bucket's duplicate runs, with its first occurrences in the final pair only.

        A bucket that exceeds the buffer is sorted incrementally, retaining only first occurrences.
        """
        buffer = []
        free_bytes = self.settings.max_unsorted_bytes
        for batch in batches:
            buffer.append(batch)
            free_bytes -= batch.nbytes
            if free_bytes < 0:
                duplicates, first_seen = self._sort(pa.concat_batches(buffer))
                yield duplicates, self._passages(first_seen[:0])
                buffer = [first_seen]
                free_bytes = max(self.settings.max_unsorted_bytes, first_seen.nbytes)
        duplicates, first_seen = self._sort(pa.concat_batches(buffer))
        yield duplicates, self._passages(first_seen)

    def _sort(self, records: pa.RecordBatch) -> tuple[Columns, pa.RecordBatch]:
        duplicates = [records.filter(records["content"].is_null())]
        first_seen = [records[:0]]
        records = records.drop_null().sort_by("owner")
        sizes = records["n_windows"].to_numpy() + self.settings.min_bytes
        for part in arrays.batch_slices_by_group(
            records["owner"].to_numpy(), sizes, _SORTED_BYTES
        ):
            passages = self._passages(records[part])
            duplicate_runs, first_runs = passages.find_repeats()
            duplicates.append(_locate_runs(passages, duplicate_runs))
            remaining = _passages_to_records(passages.excerpts(first_runs))
            first_seen.append(pa.record_batch(remaining, schema=records.schema))
        names = ("place", "version", "start", "n_windows")
        runs = {
            name: np.concatenate([part[name] for part in duplicates]) for name in names
        }
        return runs, pa.concat_batches(first_seen)

    def _passages(self, records: pa.RecordBatch) -> Passages:
        columns = (
            records[name].to_numpy() for name in ("owner", "place", "version", "start")
        )
        return Passages(
            self.settings.min_bytes, *columns, Ragged.from_binary(records["content"])
        )

    def _addressed(self, records: Columns) -> tuple[np.ndarray, Columns]:
        return (records["owner"] >> 1) % self.n_buckets, records


def _hash_documents(records: Columns) -> np.ndarray:
    return arrays.mix64(arrays.mix64(records["version"]) ^ records["place"])


def _explode_windows(passages: Passages) -> Passages:
    """Return one passage per window, with the window's hash as its owner key."""
    runs = passages.whole()
    rows = runs.passage.repeat(runs.n_windows)
    starts = arrays.concat_ranges(*runs[1:])
    hashes = PrefixHashes(passages.content.values).sliding(passages.window)
    owners = arrays.mix64(hashes[passages.content.offsets[rows] + starts])
    return replace(
        passages.excerpts(WindowRuns(rows, starts, np.ones_like(rows))), owner=owners
    )


def _passages_to_records(passages: Passages) -> Columns:
    payload = {"owner": passages.owner, "content": passages.content.to_binary()}
    return _locate_runs(passages, passages.whole()) | payload


def _locate_runs(passages: Passages, runs: WindowRuns) -> dict[str, np.ndarray]:
    return {
        "place": passages.place[runs.passage],
        "version": passages.version[runs.passage],
        "start": passages.start[runs.passage] + runs.start,
        "n_windows": runs.n_windows,
    }


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten a list-of-structs column into parent row indices followed by one array per field."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [
        rows,
        *(field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()),
    ]


def _merge_adjacent_runs(
    runs: pa.Array, windows_per_row: np.ndarray
) -> tuple[WindowRuns, np.ndarray]:
    """Merge contiguous window runs that have the same owner."""
    rows, starts, n_windows, owners = _flatten_struct_lists(runs)
    order = np.argsort(rows << 32 | starts)
    order = order[(starts + n_windows <= windows_per_row[rows])[order]]
    rows, starts, n_windows, owners = (
        col[order] for col in (rows, starts, n_windows, owners)
    )
    cumulative_gaps = starts - arrays.lengths_to_offsets(n_windows)[:-1]
    first, _ = arrays.find_runs(arrays.mark_run_starts(rows, owners, cumulative_gaps))
    return (
        WindowRuns(rows[first], starts[first], np.add.reduceat(n_windows, first)),
        owners[first],
    )


def _remove_spans(
    content: pa.Array,
    place: pa.Array,
    version: pa.Array,
    duplicate_runs: pa.Array,
    window: int,
) -> Columns:
    rows, starts, n_windows, places, versions = _flatten_struct_lists(duplicate_runs)
    same_doc = (places == place.to_numpy()[rows]) & (
        versions == version.to_numpy()[rows]
    )
    rows, starts, ends = (
        rows[same_doc],
        starts[same_doc],
        (starts + n_windows + window - 1)[same_doc],
    )
    running_max_end = np.maximum.accumulate(rows << 32 | ends)
    first = np.flatnonzero(rows << 32 | starts > np.append(-1, running_max_end)[:-1])
    rows = rows[first]
    starts = starts[first]
    ends = np.maximum.reduceat(ends, first)

    n_spans = np.bincount(rows, minlength=len(content))
    offsets = arrays.lengths_to_offsets(n_spans)
    retained = []
    for text, low, high in zip(content.to_pylist(), offsets, offsets[1:]):
        gaps = zip(
            [0, *ends[low:high].tolist()], [*starts[low:high].tolist(), len(text)]
        )
        retained.append([text[start:end] for start, end in gaps])
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return {
        "n_removed": np.diff(arrays.lengths_to_offsets(ends - starts)[offsets]),
        "n_spans": n_spans,
        "removed_spans": pa.ListArray.from_arrays(offsets.astype(np.int32), spans),
        "kept_bytes": [b"".join(parts) for parts in retained],
        "kept_text": [
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in retained
        ],
    }
