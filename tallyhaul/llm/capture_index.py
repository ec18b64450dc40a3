"""Build an index of all captures in a set of archives, sorted by URL key and timestamp.

The index is built with an external merge sort. The task that reads an archive sorts its captures
into a run. Sampled keys range-partition the runs into partitions of similar size, and each
partition is merged across all runs with a loser tree. Sort keys end with the record's archive and
offset, so even captures with the same URL and timestamp can be split across partitions.

Runs are shuffled in pages. A run's next page is needed exactly when the last key of its previous
page has been merged, so Spark sorts the pages by that key and a task never holds more than one
page per run. If there are too many runs for that, intermediate passes merge them in groups.
"""

import os
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import chain, groupby, islice
from operator import attrgetter
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    asc_nulls_first,
    col,
    count,
    left,
    lit,
    pmod,
    split,
    xxhash64,
)

from tallyhaul.llm.loser_tree import merge_runs
from tallyhaul.llm.tasks import Batches, BatchOutput, map_batches, tuples
from tallyhaul.llm.warc import (
    CAPTURE_SCHEMA,
    read_archive_files,
    iter_captures_by_archive,
)
from tallyhaul.operators.joins import lookup_join
from tallyhaul.sources.scratch import StageMaterializer

_ENTRY_SCHEMA = f"sort_key string, {CAPTURE_SCHEMA}"
_PAGE_SCHEMA = (
    f"part int, after string, continues boolean, entries array<struct<{_ENTRY_SCHEMA}>>"
)

_ENTRIES_PER_PAGE = 128
_MERGE_BATCH_SIZE = 4096
_SAMPLES_PER_PARTITION = 20
_MAX_PARTITIONS = 20_000

# Any string is a valid partition bound, so long keys can be truncated when sampled.
_SAMPLE_KEY_LENGTH = 512

_URL_PATTERN = re.compile(
    r"[^:/?#]*://(?:[^/?#]*@)?(?P<host>[^/?#]*?)(?::(?P<port>\d*))?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#|$)"
)
_UNPRINTABLE_PATTERN = re.compile(r"[^!-~]+")


class _Page(NamedTuple):
    """A page of a sorted run. `after` is the preceding key; `continues` means more pages follow."""

    part: int
    after: str | None
    continues: bool
    entries: pa.StructArray


def url_key(url: str) -> str:
    """Return a URL's SURT-style key: http://www.Example.org/?z&b becomes org,example)/?b&z."""
    url = _UNPRINTABLE_PATTERN.sub(lambda match: quote(match.group()), url).lower()
    if not (url_match := _URL_PATTERN.match(url)):
        return url
    host, port, path, query = url_match.groups()
    key = ",".join(reversed(host.removeprefix("www.").split(".")))
    key += f":{port}" if port and port not in ("80", "443") else ""
    return f"{key}){path or '/'}" + (
        f"?{'&'.join(sorted(query.split('&')))}" if query else ""
    )


def index_captures(
    spark: SparkSession,
    path: str | os.PathLike,
    captures_per_part: int = 200_000,
    fan_in: int = 1024,
) -> DataFrame:
    """Index the captures in a folder of archives, ordered by (`part`, `position`).

    Each row has a `url_key`, a 14-digit `timestamp` and the columns of CAPTURE_SCHEMA. Ties on key
    and timestamp are broken by archive and offset. The result is empty if there are no archives.
    Each task merges at most roughly `fan_in` runs; this setting does not affect the order.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    stages = StageMaterializer()
    runs = stages.advance(
        map_batches(read_archive_files(spark, path), _build_sorted_runs, _ENTRY_SCHEMA)
    )
    num_captures, num_archives = runs.agg(
        count("*"), approx_count_distinct("archive")
    ).first()
    bounds = _sample_partition_bounds(runs, num_captures, captures_per_part)
    num_groups = num_archives
    while num_groups > fan_in:
        # Powers of two ensure that each group is fully contained in one group of the next pass.
        num_groups = 2 ** ((num_groups - 1) // fan_in).bit_length()
        merged = _merge_pass(runs, num_groups, bounds[num_groups - 1 :: num_groups])
        runs = stages.advance(merged.drop("part", "position"))
    merged = _merge_pass(runs, 1, bounds)
    key_fields = split("sort_key", " ")
    return merged.withColumns(
        {"url_key": key_fields[0], "timestamp": key_fields[1]}
    ).drop("sort_key")


def get_capture_history(index: DataFrame, url: str) -> DataFrame:
    """Return a URL's captures, oldest first. A stored index is sorted, enabling data skipping."""
    return index.where(col("url_key") == url_key(url)).orderBy("part", "position")


def resolve_revisits(index: DataFrame) -> DataFrame:
    """Add the full `payload_bytes` to each capture, and `original_page_id` to each revisit.

    Both are null for a revisit whose original response is not in the index.
    """
    is_response = col("record_type") == "response"
    by_record = index.where(is_response).groupBy(col("record_id").alias("refers_to"))
    response_lookup = by_record.agg(
        F.max("stored_bytes").alias("payload_bytes"),
        F.max("page_id").alias("original_page_id"),
    )
    revisits = lookup_join(
        index.where(~is_response), response_lookup, "refers_to", "left"
    )
    responses = index.where(is_response).withColumn(
        "payload_bytes", col("stored_bytes")
    )
    return revisits.unionByName(responses, allowMissingColumns=True)


def _build_sorted_runs(files: Batches) -> Iterator[BatchOutput]:
    for captures in iter_captures_by_archive(files):
        run = []
        for capture, _ in captures:
            timestamp = re.sub(r"[^0-9]", "", capture.date)[:14].ljust(14, "0")
            location = f"{capture.archive} {capture.offset:012d}"
            run.append((f"{url_key(capture.url)} {timestamp} {location}", *capture))
        yield sorted(run)


def _sample_partition_bounds(
    runs: DataFrame, num_captures: int, captures_per_part: int
) -> list[str]:
    """Return the lower bound of every partition but the first, using a bounded sample of keys."""
    shuffle_partitions = int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(
        max(shuffle_partitions, -(-num_captures // captures_per_part)), _MAX_PARTITIONS
    )
    sample_modulus = max(1, num_captures // (num_partitions * _SAMPLES_PER_PARTITION))
    sampled = runs.where(xxhash64("sort_key") % sample_modulus == 0)
    keys = sampled.select(left("sort_key", lit(_SAMPLE_KEY_LENGTH))).collect()
    step = max(1, -(-len(keys) // num_partitions))
    return sorted(key for (key,) in keys)[step::step]


def _merge_pass(runs: DataFrame, num_groups: int, bounds: list[str]) -> DataFrame:
    """Hash the runs into groups and merge each group into one run, with one task per partition."""
    bounds_bc = runs.sparkSession.sparkContext.broadcast(bounds)
    num_partitions = len(bounds) + 1
    assigned = runs.select(
        pmod(xxhash64("archive"), lit(num_groups)) * num_partitions, "*"
    )
    pages = map_batches(
        assigned, lambda batches: _paginate_runs(bounds_bc.value, batches), _PAGE_SCHEMA
    )
    sorted_pages = pages.repartitionById(
        num_groups * num_partitions, "part"
    ).sortWithinPartitions("part", asc_nulls_first("after"))
    return map_batches(
        sorted_pages, _merge_partitions, f"part int, position long, {_ENTRY_SCHEMA}"
    )


def _paginate_runs(bounds: list[str], batches: Batches) -> Iterator[BatchOutput]:
    """Split runs into pages, treating each increasing key sequence in a partition as one run."""
    page, partition, previous_key = [], 0, None
    for batch in batches:
        completed_pages = []
        for partition_offset, *entry in tuples(batch):
            entry_partition = partition_offset + bisect_right(bounds, entry[0])
            continues = (
                bool(page) and entry_partition == partition and page[-1][0] < entry[0]
            )
            if page and (not continues or len(page) == _ENTRIES_PER_PAGE):
                completed_pages.append((partition, previous_key, continues, page))
                page, previous_key = [], page[-1][0] if continues else None
            page.append(tuple(entry))
            partition = entry_partition
        yield completed_pages
    yield [(partition, previous_key, False, page)]


def _merge_partitions(batches: Batches) -> Iterator[BatchOutput]:
    pages = (
        _Page(*header, entries.values)
        for batch in batches
        for header, entries in zip(
            tuples(batch.drop_columns("entries")), batch["entries"]
        )
    )
    for partition, partition_pages in groupby(pages, attrgetter("part")):
        first_pages, remaining_pages = [], iter(())
        for page in partition_pages:
            if page.after is not None:
                remaining_pages = chain([page], partition_pages)
                break
            first_pages.append(page)
        merged = enumerate(
            merge_runs(
                [_iter_run_entries(page, remaining_pages) for page in first_pages]
            )
        )
        while output_batch := list(islice(merged, _MERGE_BATCH_SIZE)):
            yield [(partition, position, *entry) for position, entry in output_batch]


def _iter_run_entries(
    first_page: _Page, remaining_pages: Iterator[_Page]
) -> Iterator[tuple]:
    """Yield a run's entries. The shared `remaining_pages` must be in the order runs need them."""
    for page in chain([first_page], remaining_pages):
        yield from tuples(pa.RecordBatch.from_struct_array(page.entries))
        if not page.continues:
            return
