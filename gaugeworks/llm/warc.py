"""Write pages to sharded, byte-for-byte reproducible WARC archives and read them back.

Pages are range-partitioned and sorted by URL, and each shard is written by one task, with one gzip
member per record. Files are written under a temporary name and renamed on completion. They become
visible only once the manifest is committed, so readers never see partial output from a lost executor.

Tasks access the folder through PyArrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import hashlib
import io
import itertools
import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gaugeworks.llm.support.blocks import Batches, rebatch_by_size
from gaugeworks.llm.support.rows import text_or_empty
from gaugeworks.llm.support.shards import MAX_SHARDS, shard_by_range
from gaugeworks.llm.warc_format import (
    Capture,
    CorruptArchiveError,
    encode_base32,
    build_info_record,
    read_pages,
    build_response_record,
    build_revisit_record,
)
from gaugeworks.plans.skew import broadcast_if_small
from gaugeworks.sources.storage import Storage, escape_glob
from gaugeworks.sources.versions import VersionedFolder

SHARD_BYTES = 64 << 20
FILE_BYTES = 16 << 20
MANIFEST = "file string, n_records bigint, n_bytes bigint, sha256 string"
RECORD = """
    page_id bigint, url string, record_type string, record_id string, refers_to bigint, refers_to_record string,
    payload_digest string, payload_bytes bigint, payload binary"""

_HEADER_BYTES = 500
_BATCH_BYTES = 4 << 20


def _resolve_file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _gzip(record: bytes) -> bytes:
    """Compress a record into one gzip member. Unlike the gzip module, this never puts a timestamp in the header."""
    return zlib.compress(record, wbits=31)


def _iter_shard_records(batches: Batches, date: str) -> Iterator[bytes]:
    rows = (
        row
        for batch in rebatch_by_size(batches, _BATCH_BYTES, text="payload")
        for row in batch.to_pylist()
    )
    for (page_id, url, sha1), group in itertools.groupby(
        rows, lambda row: (row["page_id"], row["url"], row["sha1"])
    ):
        for occurrence, row in enumerate(group):
            page = Capture(page_id, url, occurrence)
            original = row["original"] and Capture(**row["original"])
            if original in (None, page):
                yield build_response_record(page, row["payload"], date)
            else:
                yield build_revisit_record(
                    page, original, encode_base32(sha1), row["size"], date
                )


def _write_shard(
    records: Iterator[bytes], folder_uri: str, shard: int, file_bytes: int, date: str
) -> Iterator[dict]:
    """Write the records, rolling over to a new file at ``file_bytes``, and yield each file's manifest entry."""
    fs, folder = _resolve_file_system(folder_uri)
    fs.create_dir(folder)
    members = map(_gzip, records)
    member, file_index = next(members, None), 0
    while member:
        file_name = f"pages-{shard:06d}-{file_index:05d}.warc.gz"
        temp_path = f"{folder}/.{file_name}.{uuid.uuid4().hex}.open"
        info_member = _gzip(build_info_record(file_name, member, date))
        checksum = hashlib.sha256(info_member)
        n_bytes = len(info_member)
        n_records = 0
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as out:
            out.write(info_member)
            while member and (n_records == 0 or n_bytes + len(member) <= file_bytes):
                out.write(member)
                checksum.update(member)
                member, n_bytes, n_records = (
                    next(members, None),
                    n_bytes + len(member),
                    n_records + 1,
                )
        # Another task attempt may have written this file already. The bytes are identical, so overwriting is safe.
        fs.move(temp_path, f"{folder}/{file_name}")
        yield {
            "file": file_name,
            "n_records": n_records,
            "n_bytes": n_bytes,
            "sha256": checksum.hexdigest(),
        }
        file_index += 1


def _deduplicate_payloads(rows: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the ``original`` page of each duplicated payload and set the payload to null on the other pages."""
    page_key = F.struct("page_id", "url")
    by_payload = rows.where(F.col("size") >= min_revisit_bytes).groupBy("sha1", "size")
    duplicates = (
        by_payload.agg(F.max(page_key).alias("original"), F.count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = rows.join(broadcast_if_small(duplicates), ["sha1", "size"], "left")
    return joined.withColumn(
        "payload",
        F.when(
            F.isnull("original") | (F.col("original") == page_key), F.col("payload")
        ),
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    file_bytes: int = FILE_BYTES,
    shard_bytes: int = SHARD_BYTES,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Write one record per row as the next version of ``folder`` and return its ``MANIFEST``, one row per file.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer id
    becomes a response record and the others become revisit records. Headers, record ids and digests
    are derived from the rows, and every record is stamped with ``date``. Shards hold about
    ``shard_bytes`` uncompressed, and files at most ``file_bytes`` compressed, unless a single record
    is larger. Increase both for a large crawl.

    A null ``html`` is written as an empty payload and a null URL as ``about:blank``. Null ids sort
    first, and ties on id are broken by URL. Duplicate rows are all written, the later ones as
    revisits. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    payload = text_or_empty(html).cast("binary")
    key_columns = [
        F.col(id_column).cast("bigint"),
        F.make_valid_utf8(url),
        F.unhex(F.sha1(payload)),
    ]
    rows = pages.select(*key_columns, F.length(payload), payload).toDF(
        "page_id", "url", "sha1", "size", "payload"
    )
    sort_keys = [F.col("url"), F.col("page_id"), F.col("sha1")]
    size = F.coalesce(F.length("payload"), F.lit(0))
    shards = shard_by_range(
        _deduplicate_payloads(rows, min_revisit_bytes),
        sort_keys,
        size + _HEADER_BYTES,
        shard_bytes,
    )

    def write_version(version: str) -> None:
        uri = Storage(spark, version).uri(version)

        def write_partition(batches: Batches) -> Batches:
            shard = TaskContext.get().partitionId()
            for entry in _write_shard(
                _iter_shard_records(batches, date), uri, shard, file_bytes, date
            ):
                yield pa.RecordBatch.from_pylist([entry])

        shards.mapInArrow(write_partition, MANIFEST).write.json(f"{version}/manifest")

    return _read_manifest(spark, VersionedFolder(spark, folder).publish(write_version))


def _read_manifest(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(MANIFEST).json(
        escape_glob(f"{version}/manifest"), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the latest committed version as one ``RECORD`` per page, optionally without the ``payload`` column.

    A revisit record has no payload, but has the size and digest of the payload it refers to. Only
    files listed in the manifest are read, and each is streamed. The job fails on a digest mismatch
    or if a file's record count differs from the manifest.
    """
    version = VersionedFolder(spark, folder).latest()
    if version is None:
        raise FileNotFoundError(f"there is no committed archive in {folder}")
    uri = Storage(spark, version).uri(version)
    schema = StructType(
        [
            field
            for field in StructType.fromDDL(RECORD)
            if payloads or field.name != "payload"
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def read_partition(manifest_batches: Batches) -> Batches:
        fs, path = _resolve_file_system(uri)
        for entry in (
            entry for batch in manifest_batches for entry in batch.to_pylist()
        ):
            buffer, buffered_bytes, n_records = [], 0, 0
            with io.BufferedReader(
                fs.open_input_stream(f"{path}/{entry['file']}", "gzip"), 1 << 20
            ) as stream:
                for n_records, page in enumerate(read_pages(stream), 1):
                    buffer.append(page)
                    buffered_bytes += _HEADER_BYTES + len(page["payload"] or b"")
                    if (
                        buffered_bytes >= _BATCH_BYTES
                        or n_records == entry["n_records"]
                    ):
                        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                        buffer, buffered_bytes = [], 0
            if n_records != entry["n_records"]:
                raise CorruptArchiveError(
                    f"{entry['file']} has {n_records} records instead of {entry['n_records']}"
                )

    manifest = _read_manifest(spark, version)
    n_files, n_bytes = manifest.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
    ).first()
    n_tasks = min(
        n_files,
        max(math.ceil(n_bytes / FILE_BYTES), spark.sparkContext.defaultParallelism),
        MAX_SHARDS,
    )
    return manifest.repartitionByRange(max(n_tasks, 1), "file").mapInArrow(
        read_partition, schema
    )
