"""Write web pages to WARC archives, and read archives of any size in parallel splits.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
each task only lists candidate records and the offsets of their successors. The real records are
the candidates reachable from the start of the file. Pointer jumping resolves that chain in a
logarithmic number of steps: in memory within a split, and with joins across splits.
"""

import logging
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.llm import storage, warc_records
from tillworks.llm.rows import join_lookup, text_or_empty
from tillworks.llm.tasks import (
    Batches,
    Columns,
    batch_rows_by_size,
    map_batches,
    slice_text_batches,
)
from tillworks.operators.frames import collect_aggregates
from tillworks.session import get_shuffle_partitions
from tillworks.sources.files import list_data_files
from tillworks.workspace import spill, temporary_spills

log = logging.getLogger(__name__)

_CANDIDATES_SCHEMA = (
    "path string, start long, stop long, "
    "offsets array<long>, successors array<long>, exits array<long>"
)
_RECORDS_SCHEMA = (
    "path string, offset long, record_type string, record_id string, date string, url string, "
    "page_id long, refers_to long, payload binary, payload_bytes long, payload_digest string"
)


def write_warc(
    pages: DataFrame,
    path: str,
    revisit_from_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> int:
    """Write a record per row (``page_id``, ``url``, ``html``) to a new directory; return the count.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest id
    (nulls last) is written as a response, as are duplicates of that row, and the rest as revisits
    that refer to it. All other pages are responses. Null html becomes an empty payload and a null
    url becomes ``about:blank``. URLs are percent-encoded, and those over 512 KB are replaced by
    their digest. Each non-empty partition is written to one archive.
    """
    folder = storage.create_output_dir(pages.sparkSession, path)
    date = f"{(captured_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = text_or_empty("html").cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string"))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"), url, payload, F.sha2(payload, 256)
    )
    hashed_pages = hashed_pages.toDF("page_id", "url", "text", "sha256")
    originals = spill(
        hashed_pages.filter(F.length("text") >= revisit_from_bytes)
        .groupBy("sha256")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    pages_with_refs = join_lookup(hashed_pages, originals, "sha256", "left").select(
        "page_id", "url", "text", F.nullif("original", "page_id").alias("refers_to")
    )
    write_partition = partial(
        _write_archive, folder=folder, date=date, compress=compress
    )
    return (
        collect_aggregates(
            map_batches(pages_with_refs, write_partition, "records long"),
            n=F.sum("records"),
        ).n
        or 0
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int = 8 << 20, strict: bool = True
) -> DataFrame:
    """Read the records of every ``.warc`` and ``.warc.gz`` file under ``path``.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``date``, ``url``, ``page_id``,
    ``refers_to``, ``payload``, ``payload_bytes`` and ``payload_digest``. A revisit has no payload,
    but reports the size and digest of the original. ``split_bytes`` does not affect the result.

    A broken record chain or a header over 1 MB fails the read. If ``strict`` is false, a warning is
    logged instead and the file's records up to the break are returned.
    """
    is_archive = F.col("path").rlike(r"\.warc(\.gz)?$")
    files = list_data_files(spark, path).filter(is_archive & (F.col("length") > 0))
    start = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes).cast("long"))
    )
    splits = files.select("path", "length", start.alias("start")).select(
        "path", "start", F.least("length", F.col("start") + split_bytes).alias("stop")
    )
    candidates = spill(
        map_batches(_repartition_splits(splits), _list_candidates, _CANDIDATES_SCHEMA)
    )
    max_hops = (
        collect_aggregates(candidates, last=F.max("start")).last or 0
    ) // split_bytes
    entry_points = _find_entry_points(candidates, max_hops).select(
        "path",
        "offset",
        (F.col("offset") - F.col("offset") % split_bytes).alias("start"),
    )

    def read_partition(batches: Batches) -> Iterator[list[dict]]:
        records = (_read_split(split, strict) for split in _iter_rows(batches))
        return batch_rows_by_size(chain.from_iterable(records), "payload")

    reachable_splits = candidates.drop("exits").join(entry_points, ["path", "start"])
    return map_batches(
        _repartition_splits(reachable_splits), read_partition, _RECORDS_SCHEMA
    )


def _write_archive(
    batches: Batches, folder: str, date: str, compress: bool
) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in slice_text_batches(batches)
    )
    if (first_page := next(pages, None)) is None:
        return
    filename = (
        f"pages-{TaskContext.get().partitionId():05d}.warc{'.gz' if compress else ''}"
    )
    record_count = 0
    with storage.create(f"{folder}/{filename}") as file:
        for page in chain([first_page], pages):
            record = warc_records.encode(payload=page.pop("text"), date=date, **page)
            file.write(warc_records.compress(record) if compress else record)
            record_count += 1
    yield {"records": [record_count]}


def _repartition_splits(splits: DataFrame) -> DataFrame:
    """Repartition round-robin, since each split is a small row that is expensive to process."""
    return splits.repartition(get_shuffle_partitions(splits.sparkSession))


def _iter_rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _list_candidates(batches: Batches) -> Iterator[list[dict]]:
    """Yield each split's candidates, their successors, and where each chain exits or breaks."""
    for split in _iter_rows(batches):
        with storage.open_file(split["path"]) as file:
            compressed = split["path"].endswith(".gz")
            candidates = list(
                warc_records.find_record_candidates(
                    file, split["start"], split["stop"], compressed
                )
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T
        *_, chain_ends = _doubling_jumps(offsets, successors)
        yield [
            split
            | {
                "offsets": offsets,
                "successors": successors,
                "exits": successors[chain_ends],
            }
        ]


def _doubling_jumps(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the candidate indices 1, 2, 4, ... hops ahead, until every chain in the split ends."""
    jump = np.searchsorted(offsets, successors)
    jump = np.where(np.isin(successors, offsets), jump, np.arange(len(offsets)))
    yield jump
    while not np.array_equal(jump, next_jump := jump[jump]):
        yield (jump := next_jump)


def _find_entry_points(candidates: DataFrame, max_hops: int) -> DataFrame:
    """Return each (``path``, ``offset``) at which the chain from a file's start enters a split."""
    entry_points = candidates.filter("start = 0").select(
        "path", F.col("start").alias("offset")
    )
    jumps = (
        candidates.select("path", "stop", F.inline(F.arrays_zip("offsets", "exits")))
        .filter("exits >= stop")
        .select(
            "path", F.col("offsets").alias("offset"), F.col("exits").alias("target")
        )
    )
    join_keys = ["path", "offset"]
    possible_entries = (
        jumps.select("path", F.col("target").alias("offset"))
        .union(entry_points)
        .distinct()
    )
    jumps = jumps.join(possible_entries, join_keys, "left_semi")
    with temporary_spills(candidates.sparkSession) as spill_temp:
        for _ in range(max_hops.bit_length()):
            jumps = spill_temp(jumps)
            entry_points = spill_temp(
                entry_points.union(
                    entry_points.join(jumps, join_keys).select("path", "target")
                )
            )
            doubled_jumps = jumps.toDF("path", "origin", "offset").join(
                jumps, join_keys
            )
            jumps = doubled_jumps.select(
                "path", F.col("origin").alias("offset"), "target"
            )
        return spill(entry_points)


def _read_split(split: dict, strict: bool) -> Iterator[dict]:
    """Decode the candidates that are reachable from the split's entry point."""
    path, position = split["path"], split["offset"]
    offsets, successors = (
        np.array(split[name], np.int64) for name in ("offsets", "successors")
    )
    reachable = offsets == position
    for jump in _doubling_jumps(offsets, successors):
        reachable[jump[reachable]] = True

    def report_corrupt_record(offset: int) -> None:
        if strict:
            raise ValueError(f"{path} has no complete record at byte {offset}.")
        log.warning("%s has no complete record at byte %d.", path, offset)

    with storage.open_file(path) as file:
        data = file.read_at(
            int(successors[reachable].max(initial=position)) - position, position
        )
    base_offset = position
    for offset, position in zip(
        offsets[reachable].tolist(), successors[reachable].tolist()
    ):
        try:
            record = warc_records.decode(
                data[offset - base_offset : position - base_offset], path.endswith("gz")
            )
        except ValueError:
            report_corrupt_record(offset)
        else:
            yield record | {"path": path, "offset": offset}
    if position < split["stop"]:
        report_corrupt_record(position)
