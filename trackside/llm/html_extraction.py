"""Extract the main text of web pages by removing boilerplate repeated within each host.

Each page is tokenized into a stream of tags and words. A suffix array over a host's streams finds
long n-grams (``runs``) that recur on distinct pages, such as menus, footers, notices and rotating
ads. Blocks covered by these n-grams are removed and unique text is kept. Markup heuristics then
handle boilerplate that does not repeat, such as reader comments.

Large hosts are split into partitions (``part``), each with its own suffix array. An n-gram may
occur on one page in each of two partitions, so page counts are summed across partitions, and each
partition receives the totals for the repeated n-grams it contains. The result is independent of
the partitioning. Most n-grams occur on a single page, so partitions first compare short
fingerprints (``marks``) and count only the n-grams that may be repeated.
"""

import hashlib
import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_schema

from trackside.llm.arrays import to_list_array, iter_slices_by_size, list_lengths
from trackside.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, Block, parse_blocks
from trackside.llm.run_marks import (
    bucket_keys,
    group_fingerprints_by_bucket,
    compute_fingerprints,
    pack_marks,
    unpack_fingerprints,
)
from trackside.llm.suffix_array import TokenStream
from trackside.llm.text import null_to_empty, to_valid_utf8
from trackside.primitives.joins import skew_safe_join
from trackside.schemas import BINARY, INT, LONG, STRING, build_schema
from trackside.workspace import materialize

_HOST_PATTERN = (
    r"\A\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"
)
_CHUNK_BYTES = 4 << 20
_HOST_PARTITION_KEY = ["host", "n_parts", "part"]

_TOKEN_STREAMS_SCHEMA = build_schema(host=STRING, n_parts=INT, part=INT, tokens=BINARY)
_PAGE_DIGESTS_SCHEMA = build_schema(host=STRING, n_parts=INT, part=INT, digest=BINARY)
_FINGERPRINTS_SCHEMA = build_schema(
    host=STRING, n_parts=INT, part=INT, bucket=INT, marks=BINARY
)
_REPEATED_NGRAMS_SCHEMA = build_schema(
    host=STRING,
    n_parts=INT,
    part=INT,
    host_pages=LONG,
    runs=ArrayType(LONG),
    pages=ArrayType(LONG),
)
_NGRAM_COUNTS_SCHEMA = build_schema(
    host=STRING,
    n_parts=INT,
    part=INT,
    bucket=INT,
    part_pages=INT,
    runs=ArrayType(LONG),
    pages=ArrayType(INT),
)
_EXTRACTED_TEXT_SCHEMA = build_schema(
    page_id=LONG,
    url=STRING,
    text=STRING,
    n_blocks=INT,
    n_repeated_blocks=INT,
    n_kept_blocks=INT,
)


@dataclass(frozen=True)
class ExtractionRules:
    """Thresholds for classifying repeated blocks as boilerplate.

    N-grams of ``run_tokens`` tokens must cover at least ``min_cover`` of the block's words and
    occur on at least two distinct pages, regardless of host size. Inside an element marked up as
    an article, they must occur on at least ``article_pages`` pages and ``article_share`` of the
    host's pages, because articles quote and copy each other. A page without article markup is
    narrowed to the headline's ancestor that contains ``headline_share`` of the non-repeated words;
    1 disables this. ``part_pages`` and ``part_bytes`` only control task size.
    """

    run_tokens: int = 8
    min_cover: float = 0.8
    article_share: float = 0.8
    article_pages: int = 4
    headline_share: float = 0.4
    part_pages: int = 1024
    part_bytes: int = 16 << 20


def extract_main_text(
    pages: DataFrame, rules: ExtractionRules = ExtractionRules()
) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its ``html``.

    Whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    ``n_blocks`` is the page's total block count, ``n_repeated_blocks`` the number removed as
    repeats, and ``n_kept_blocks`` the number retained.

    Null, empty and all-boilerplate pages produce empty text. Pages with identical blocks count
    once, so duplicate pages and rows keep their text. A page whose ``url`` is null or has no host
    is not compared with other pages. Other columns are ignored.
    """
    partitioned_df = _with_host_partitions(pages, rules)
    ngrams_df = _find_repeated_ngrams(partitioned_df, rules)

    def extract_partition(
        partition_pages: pa.Table, partition_ngrams: pa.Table
    ) -> pa.Table:
        return _extract_partition_text(partition_pages, partition_ngrams, rules)

    return (
        partitioned_df.groupBy(_HOST_PARTITION_KEY)
        .cogroup(ngrams_df.groupBy(_HOST_PARTITION_KEY))
        .applyInArrow(extract_partition, _EXTRACTED_TEXT_SCHEMA)
    )


def _with_host_partitions(pages: DataFrame, rules: ExtractionRules) -> DataFrame:
    """Add ``host`` (empty if unknown), its partition count ``n_parts`` and the index ``part``."""
    host = F.lower(F.regexp_extract(to_valid_utf8("url"), _HOST_PATTERN, 1)).alias(
        "host"
    )
    with_host_df = pages.select(F.col("page_id").cast("long"), "url", "html", host)
    n_parts_by_size = F.sum(F.octet_length(null_to_empty("html"))) / rules.part_bytes
    n_parts = F.ceil(F.greatest(F.count("*") / rules.part_pages, n_parts_by_size)).cast(
        "int"
    )
    large_hosts_df = (
        with_host_df.groupBy("host").agg(n_parts.alias("n_parts")).where("n_parts > 1")
    )
    with_host_df = skew_safe_join(
        with_host_df, materialize(large_hosts_df, "large-hosts"), "host", "left"
    ).withColumns(
        {"n_parts": F.coalesce("n_parts", F.lit(1)), "html": to_valid_utf8("html")}
    )
    return with_host_df.withColumn(
        "part", F.pmod(F.hash("page_id", "url"), F.col("n_parts"))
    )


def _find_repeated_ngrams(
    partitioned_df: DataFrame, rules: ExtractionRules
) -> DataFrame:
    """Return each partition's n-grams that repeat within its host.

    ``runs`` holds the n-gram hashes, ``pages`` their host-wide page counts, and ``host_pages`` the
    host's number of distinct pages.
    """

    def count_partition(
        key: tuple[pa.Scalar, ...], part: pa.Table, shared: pa.Table
    ) -> pa.Table:
        return _count_ngrams(key, part, shared, rules.run_tokens)

    def fingerprint_partition(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
        return _fingerprint_ngrams(key, part, rules.run_tokens)

    known_host_df = partitioned_df.where(F.col("host") != "").select(
        *_HOST_PARTITION_KEY, "html"
    )
    partitions = (
        known_host_df.mapInArrow(_iter_token_streams, _TOKEN_STREAMS_SCHEMA)
        .repartition(*_HOST_PARTITION_KEY)
        .groupBy(_HOST_PARTITION_KEY)
    )
    # A page duplicated across partitions is counted only in the lowest-numbered one.
    first_partition = F.min("part").over(Window.partitionBy("host", "digest"))
    digests_df = partitions.applyInArrow(
        _compute_page_digests, _PAGE_DIGESTS_SCHEMA
    ).withColumn("first", first_partition)
    duplicates_df = digests_df.where(F.col("part") > F.col("first"))
    fingerprint_buckets = partitions.applyInArrow(
        fingerprint_partition, _FINGERPRINTS_SCHEMA
    ).groupBy("host", "bucket")
    shared_df = fingerprint_buckets.applyInArrow(
        _find_shared_fingerprints, _FINGERPRINTS_SCHEMA
    ).unionByName(duplicates_df, allowMissingColumns=True)
    counts_df = partitions.cogroup(shared_df.groupBy(_HOST_PARTITION_KEY)).applyInArrow(
        count_partition, _NGRAM_COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("host", "bucket").applyInArrow(
        _sum_runs, _REPEATED_NGRAMS_SCHEMA
    )
    return materialize(totals_df, "host-runs")


def _compute_page_digests(key: tuple[pa.Scalar, ...], part: pa.Table) -> pa.Table:
    """Return a digest per distinct page for deduplication across a host's partitions.

    Returns no rows if the host has a single partition.
    """
    streams = part["tokens"].unique().to_pylist() if key[1].as_py() > 1 else []
    columns = [pa.repeat(value, len(streams)) for value in key]
    return pa.table(
        [*columns, list(map(_digest, streams))], to_arrow_schema(_PAGE_DIGESTS_SCHEMA)
    )


def _build_token_stream(pages: list[bytes], ngram_size: int) -> TokenStream:
    return TokenStream([np.frombuffer(page, np.uint32) for page in pages], ngram_size)


def _fingerprint_ngrams(
    key: tuple[pa.Scalar, ...], part: pa.Table, ngram_size: int
) -> pa.Table:
    """Return a partition's n-gram fingerprints by bucket, or no rows for single-partition hosts."""
    n_parts = key[1].as_py()
    if n_parts == 1:
        return to_arrow_schema(_FINGERPRINTS_SCHEMA).empty_table()
    stream = _build_token_stream(part["tokens"].unique().to_pylist(), ngram_size)
    fingerprints = group_fingerprints_by_bucket(
        stream.run_hashes[stream.starts_run], n_parts
    )
    columns = [pa.repeat(value, n_parts) for value in key]
    columns += [np.arange(n_parts), list(map(pack_marks, fingerprints))]
    return pa.table(columns, to_arrow_schema(_FINGERPRINTS_SCHEMA))


def _find_shared_fingerprints(bucket: pa.Table) -> pa.Table:
    """Filter a bucket's rows (one per partition) to fingerprints found in multiple partitions."""
    fingerprints = [
        unpack_fingerprints(packed) for packed in bucket["marks"].to_pylist()
    ]
    sorted_fingerprints = np.sort(np.concatenate(fingerprints))
    is_shared = np.zeros(sorted_fingerprints.max(initial=0) + 1, bool)
    is_shared[sorted_fingerprints[np.diff(sorted_fingerprints, prepend=-1) == 0]] = True
    packed_shared = [pack_marks(values[is_shared[values]]) for values in fingerprints]
    return pa.table(
        [*bucket.select([*_HOST_PARTITION_KEY, "bucket"]).columns, packed_shared],
        to_arrow_schema(_FINGERPRINTS_SCHEMA),
    )


def _count_ngrams(
    key: tuple[pa.Scalar, ...], part: pa.Table, shared: pa.Table, ngram_size: int
) -> pa.Table:
    """Count the pages containing each of a partition's potentially repeated n-grams.

    The n-grams are hashed into ``n_parts`` buckets. ``shared`` holds the fingerprints (``marks``)
    also found in other partitions, and the ``digest`` of each page counted by another partition.
    """
    n_parts = key[1].as_py()
    distinct_pages = part["tokens"].unique().to_pylist()
    stream = _build_token_stream(distinct_pages, ngram_size)
    ngrams = stream.repeated_runs(2)
    if fingerprint_rows := shared.select(["bucket", "marks"]).drop_null().to_pylist():
        shared_keys = [
            bucket_keys(row["bucket"], unpack_fingerprints(row["marks"]))
            for row in fingerprint_rows
        ]
        all_ngrams = stream.run_hashes[stream.starts_run]
        ngram_keys = bucket_keys(all_ngrams % n_parts, compute_fingerprints(all_ngrams))
        is_shared = pc.is_in(
            ngram_keys, pa.array(np.concatenate(shared_keys))
        ).to_numpy(zero_copy_only=False)
        ngrams = pc.unique(np.concatenate([ngrams, all_ngrams[is_shared]])).to_numpy()
    if duplicate_digests := set(shared["digest"].drop_null().to_pylist()):
        stream = _build_token_stream(
            [page for page in distinct_pages if _digest(page) not in duplicate_digests],
            ngram_size,
        )
    bucket_ids = ngrams % n_parts
    ngrams = ngrams[np.argsort(bucket_ids, kind="stable")]
    bucket_sizes = np.bincount(bucket_ids, minlength=n_parts)
    columns = [pa.repeat(value, n_parts) for value in key]
    columns += [np.arange(n_parts), np.full(n_parts, stream.n_pages)]
    columns += [
        to_list_array(ngrams, bucket_sizes),
        to_list_array(stream.pages_with(ngrams), bucket_sizes),
    ]
    return pa.table(columns, to_arrow_schema(_NGRAM_COUNTS_SCHEMA))


def _sum_runs(bucket: pa.Table) -> pa.Table:
    """Sum page counts over a bucket's rows (one per partition), keeping only repeated n-grams."""
    ngrams = pc.list_flatten(bucket["runs"]).to_numpy()
    codes = pc.dictionary_encode(ngrams).indices.to_numpy()
    page_counts = np.bincount(
        codes, pc.list_flatten(bucket["pages"]).to_numpy()
    ).astype(np.int64)[codes]
    is_repeated = page_counts > 1
    row_indices = np.repeat(np.arange(bucket.num_rows), list_lengths(bucket["runs"]))
    sizes = np.bincount(row_indices[is_repeated], minlength=bucket.num_rows)
    columns = [
        *bucket.select(_HOST_PARTITION_KEY).columns,
        pa.repeat(pc.sum(bucket["part_pages"]), len(sizes)),
    ]
    columns += [
        to_list_array(ngrams[is_repeated], sizes),
        to_list_array(page_counts[is_repeated], sizes),
    ]
    return pa.table(columns, to_arrow_schema(_REPEATED_NGRAMS_SCHEMA)).filter(sizes > 0)


def _iter_token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize pages and yield their streams, deduplicated per host partition within the task."""
    seen: set[tuple[str, int, bytes]] = set()
    for batch in batches:
        for chunk_slice in iter_slices_by_size(batch["html"], _CHUNK_BYTES):
            rows = []
            for page in batch[chunk_slice].to_pylist():
                tokens = _hash_block_tokens(parse_blocks(page["html"])).tobytes()
                dedup_key = (page["host"], page["part"], _digest(tokens))
                if dedup_key not in seen:
                    seen.add(dedup_key)
                    rows.append(page | {"tokens": tokens})
            yield pa.RecordBatch.from_pylist(
                rows, to_arrow_schema(_TOKEN_STREAMS_SCHEMA)
            )


def _digest(tokens: bytes) -> bytes:
    return hashlib.blake2b(tokens, digest_size=12).digest()


def _hash_block_tokens(blocks: list[Block]) -> np.ndarray:
    """Return one hash per token: each block's preceding tags, followed by its words."""
    tokens = (
        " ".join(" ".join(block.markup + block.words) for block in blocks)
        .encode()
        .split()
    )
    return np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens))


def _extract_partition_text(
    pages: pa.Table, runs: pa.Table, rules: ExtractionRules
) -> pa.Table:
    ngram_hashes, ngram_counts = (
        pc.list_flatten(runs[name]).to_numpy() for name in ("runs", "pages")
    )
    host_pages = runs["host_pages"][0].as_py() if runs.num_rows else 0
    rows = []
    for chunk_slice in iter_slices_by_size(pages["html"], _CHUNK_BYTES):
        parsed_pages = [
            parse_blocks(page) for page in pages["html"][chunk_slice].to_pylist()
        ]
        stream = TokenStream(
            [_hash_block_tokens(blocks) for blocks in parsed_pages], rules.run_tokens
        )
        page_counts = iter(
            _count_pages_sharing_blocks(
                parsed_pages, stream.cover(ngram_hashes, ngram_counts), rules.min_cover
            )
        )
        for blocks in parsed_pages:
            is_unique = _flag_unique_blocks(
                blocks, [next(page_counts) for _ in blocks], host_pages, rules
            )
            main_blocks = _select_main_blocks(blocks, is_unique, rules.headline_share)
            text = "\n\n".join(" ".join(block.words) for block in main_blocks)
            rows.append((text, len(blocks), is_unique.count(False), len(main_blocks)))
    columns = [list(column) for column in zip(*rows)] or [[]] * 4
    return pa.table(
        [pages["page_id"], pages["url"], *columns],
        to_arrow_schema(_EXTRACTED_TEXT_SCHEMA),
    )


def _count_pages_sharing_blocks(
    parsed_pages: list[list[Block]], token_page_counts: np.ndarray, min_coverage: float
) -> list[int]:
    """Return the number of pages that share each block.

    This is the largest N such that n-grams found on at least N pages cover ``min_coverage`` of the
    block's words.
    """
    page_counts, offset = [], 0
    for blocks in parsed_pages:
        for block in blocks:
            offset += len(block.markup)
            word_page_counts = token_page_counts[offset : offset + len(block.words)]
            min_words = math.ceil(min_coverage * len(word_page_counts))
            page_counts.append(
                int(np.sort(word_page_counts)[-min_words])
                if np.count_nonzero(word_page_counts) >= min_words
                else 0
            )
            offset += len(word_page_counts)
    return page_counts


def _flag_unique_blocks(
    blocks: list[Block], page_counts: list[int], host_pages: int, rules: ExtractionRules
) -> list[bool]:
    """Return a flag per block that is true unless the block is repeated boilerplate.

    Blocks on more than half of the host's pages form the site template. If most of the remaining
    text is also repeated, the page is a near-duplicate and those blocks are its content. They are
    kept unless they occur on more than twice as many pages as the page has copies. A marked-up
    article that would lose most of its words is kept in full.
    """

    def is_mostly_repeated(
        block_counts: list[tuple[Block, int]], threshold: float
    ) -> bool:
        return (
            sum(
                len(block.words) * (1 if n_pages >= threshold else -1)
                for block, n_pages in block_counts
            )
            > 0
        )

    content = [
        (block, n_pages)
        for block, n_pages in zip(blocks, page_counts)
        if block.part != FURNITURE
    ]
    template_threshold = max(2, host_pages // 2 + 1)
    non_template = [entry for entry in content if entry[1] < template_threshold]
    distinct_counts = sorted(
        {n_pages for _, n_pages in non_template if n_pages > 1}, reverse=True
    )
    n_copies = next(
        (
            n_pages
            for n_pages in distinct_counts
            if is_mostly_repeated(non_template, n_pages)
        ),
        0,
    )
    article_threshold = max(rules.article_pages, rules.article_share * host_pages)
    if is_mostly_repeated(
        [entry for entry in content if entry[0].part == ARTICLE], article_threshold
    ):
        article_threshold = math.inf
    region_thresholds = {ARTICLE: article_threshold, FURNITURE: 2}
    default_threshold = min(template_threshold, 2 * n_copies + 1) if n_copies else 2
    return [
        n_pages < region_thresholds.get(block.part, default_threshold)
        for block, n_pages in zip(blocks, page_counts)
    ]


def _select_main_blocks(
    blocks: list[Block], is_unique: list[bool], headline_share: float
) -> list[Block]:
    """Return the headline and the unique blocks in the page's most specific content region.

    Link-only blocks outside a marked-up article are treated as navigation and dropped.
    """
    candidates = {
        index: block
        for index, block in enumerate(blocks)
        if is_unique[index] and block.part != FURNITURE
        if block.part == ARTICLE or not block.is_links
    }
    best_region = max(
        (block.part for block in candidates.values() if not block.is_links),
        default=UNMARKED,
    )
    indices = [
        index
        for index, block in candidates.items()
        if block.part >= best_region or block.tag == "h1"
    ]
    if best_region != ARTICLE:
        indices = _select_blocks_near_headline(blocks, indices, headline_share)
    return [blocks[index] for index in indices]


def _select_blocks_near_headline(
    blocks: list[Block], indices: list[int], min_word_fraction: float
) -> list[int]:
    """Filter ``indices`` to the blocks within an ancestor of the headline.

    Uses the innermost ancestor containing ``min_word_fraction`` of the non-headline words.
    """
    headline_index = next(
        (index for index in indices if blocks[index].tag == "h1"), None
    )
    if headline_index is None:
        return indices
    shared_depths = [block.shared_depth for block in blocks]
    depths_before = accumulate(shared_depths[headline_index:0:-1], min)
    depths_after = accumulate(shared_depths[headline_index + 1 :], min)
    ancestor_depths = [*reversed(list(depths_before)), math.inf, *depths_after]
    word_counts_by_depth = sorted(
        (ancestor_depths[index], len(blocks[index].words))
        for index in indices
        if index != headline_index
    )
    words_needed, min_depth = (
        min_word_fraction * sum(n_words for _, n_words in word_counts_by_depth),
        0,
    )
    while words_needed > 0:
        min_depth, n_words = word_counts_by_depth.pop()
        words_needed -= n_words
    return [index for index in indices if ancestor_depths[index] >= min_depth]
