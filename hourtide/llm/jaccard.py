"""Exact near-duplicate clustering by Jaccard similarity of word shingles, using PartEnum (Arasu et al., 2006).

Similar sets differ in few shingles. For each band of set sizes, the shingle hash range is split into groups of three
partitions, with enough groups that two similar sets differ in at most one partition of some group. Each pair of
partitions in a group yields a signature, so similar sets share at least one. Only sets that share one are compared.

Five lossless optimizations keep this from degrading to an all-pairs comparison:

* Identical sets are deduplicated.
* A shingle unique to one document is a guaranteed difference, so sets with too many of them are pruned.
* Prefix filtering probes signatures rarest first, stopping once mismatching them all implies too many differences.
* Each set is first compared with one central set. After that, only sets in different components are compared.
* A short parity bitmap, marking partitions with an odd number of shingles, prunes most remaining candidate pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from hourtide.functions.numbers import total
from hourtide.llm.batches import to_list_array, lengths_to_offsets, row_sums
from hourtide.llm.blocks import (
    BLOCK_BYTES,
    Block,
    Corpus,
    combine_hashes,
    lower_case_words,
)
from hourtide.llm.components import merge_components, find_roots, with_root
from hourtide.llm.exchange import (
    KEYS_PER_SHARD,
    Routing,
    expand_responses,
    cogroup_parts,
    distinct,
    count_key_frequencies,
)
from hourtide.llm.expressions import document_key, unique_column_name
from hourtide.llm.scratch import ScratchDir
from hourtide.operators.joins import with_merge_hint
from hourtide.session import checkpoint

MIN_BAND_SIZE = 64
PARTITIONS_PER_GROUP = 3
PARITY_WORDS = 16
EMPTY_HASHES = np.empty(0, np.uint64)

# ``shared`` holds the shingles that also occur in other documents; ``rarity`` is the mean inverse document frequency.
SET_SCHEMA = "size long, n_shared long, rarity double, digest binary, shared array<long>, parities array<long>"
# ``proven`` is the minimum number of differences needed to mismatch all of a set's rarer signatures.
PROBE_SCHEMA = (
    "node long, size long, n_shared long, rarity double, signature long, proven long"
)


def shingle_sets(block: Block, n_words: int) -> list[np.ndarray]:
    """Return each document's sorted, distinct shingle hashes. A document shorter than ``n_words`` is one shingle."""

    def hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
        combined = hashes[: max(len(hashes) - width + 1, 0)]
        for offset in range(1, width):
            combined = combine_hashes(combined, hashes[offset : offset + len(combined)])
        return combined

    word_hashes = block.word_hashes()
    block_shingles = hash_shingles(word_hashes, n_words)
    return [
        (
            distinct(block_shingles[start : end - n_words + 1])
            if end - start >= n_words
            else hash_shingles(word_hashes[start:end], end - start)
        )
        for start, end in pairwise(block.offsets.tolist())
    ]


def compute_signatures(shingles: np.ndarray, n_groups: int) -> np.ndarray:
    """Hash the sorted ``shingles`` in each leave-one-out combination of a group's partitions, in group order."""
    n_partitions = n_groups * PARTITIONS_PER_GROUP
    partition_starts = np.arange(n_partitions, dtype=np.uint64) * np.uint64(
        2**64 // n_partitions
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), shingles.cumsum()])
    sums = np.diff(
        prefix_sums[np.append(shingles.searchsorted(partition_starts), len(shingles))]
    ).reshape(n_groups, -1)
    return combine_hashes(
        partition_starts + np.uint64(n_groups),
        (sums.sum(axis=1, keepdims=True) - sums).ravel(),
    )


def parities(shingles: np.ndarray) -> np.ndarray:
    """Build a bitmap of the partitions with an odd number of ``shingles``. Each mismatched bit implies a difference."""
    n_partitions = 64 * PARITY_WORDS
    counts = np.bincount(
        (shingles % np.uint64(n_partitions)).astype(np.intp), minlength=n_partitions
    )
    return np.packbits(counts % 2).view(np.int64)


def difference_lower_bounds(order: np.ndarray) -> np.ndarray:
    """For each signature in ``order``, return the minimum number of differences needed to mismatch all earlier ones.

    One difference changes all but one of a group's signatures; a second is needed to change the last.
    """
    ranks = order.argsort().reshape(-1, PARTITIONS_PER_GROUP)
    costs = np.zeros(len(order), np.int64)
    costs[ranks.min(axis=1)] = costs[ranks.max(axis=1)] = 1
    return costs.cumsum() - costs


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``%.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by their 64-bit hashes. Texts
    are never truncated. A text that is null or has no words has no shingles and no matches. Every row is treated as
    a document, even if its ID is null or duplicated. ``block_bytes`` and ``keys_per_shard`` bound per-task memory
    and never affect the result.
    """

    n_words: int = 5
    percent: int = 75
    block_bytes: int = BLOCK_BYTES
    keys_per_shard: int = KEYS_PER_SHARD

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 1 <= self.percent <= 100:
            raise ValueError(f"Settings out of range: {self}")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its component's smallest non-null ID)."""
        groups = self._groups(docs)
        return groups.select("document.doc_id", "size", "first.doc_id").toDF(
            "doc_id", "n_shingles", "component_id"
        )

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep one full row per component, chosen by smallest ID, then text hash. Exact duplicates are also dropped."""
        join_key = unique_column_name(docs, "document")
        representatives = (
            self._groups(docs)
            .filter("document = first")
            .select(col("document").alias(join_key))
            .distinct()
        )
        deduplicated = docs.withColumn(join_key, document_key()).dropDuplicates(
            [join_key]
        )
        return deduplicated.join(
            with_merge_hint(representatives), join_key, "left_semi"
        ).drop(join_key)

    def _groups(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``document`` key, shingle set ``size`` and the ``first`` document of its component."""
        with ScratchDir(docs.sparkSession, "jaccard") as scratch:
            sets = self._sets(docs, scratch)
            nodes, routing = self._distinct_sets(sets, scratch)
            probes = scratch.store(self._probes(nodes, routing))
            roots = find_roots(
                scratch.store(self._links(self._central_pairs(probes, scratch), nodes)),
                scratch,
            )
            remaining_edges = scratch.store(
                self._links(self._remaining_pairs(probes, nodes, roots, scratch), nodes)
            )
            roots = merge_components(roots, remaining_edges, scratch)

            members = scratch.store(
                with_root(
                    nodes.select("node", "digest", "document"), roots, "node", "root"
                )
            )
            representatives = scratch.store(
                members.groupBy("root").agg(F.min("document").alias("first"))
            )
            by_digest = members.join(with_merge_hint(representatives), "root").select(
                "digest", "first"
            )
            eligible_docs = sets.join(with_merge_hint(by_digest), "digest").select(
                "document", "size", "first"
            )
            return checkpoint(
                eligible_docs.union(
                    sets.filter("digest IS NULL").select("document", "size", "document")
                )
            )

    def _sets(self, docs: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Store one row per document. Sets that can match get a ``digest``, with shingles stored once per block."""

        def extract_shingles(part: pa.Table) -> np.ndarray:
            return np.concatenate(shingle_sets(Block.read(part), self.n_words))

        with ScratchDir(docs.sparkSession, "words") as corpus_scratch:
            keyed_docs = docs.select(document_key().alias("document"), "text")
            corpus = Corpus.store(
                keyed_docs, lower_case_words, corpus_scratch, self.block_bytes
            )
            frequencies = count_key_frequencies(
                corpus.blocks,
                extract_shingles,
                Routing.for_keys(corpus.n_words, self.keys_per_shard),
            )
            return scratch.store(
                cogroup_parts(
                    corpus.blocks,
                    frequencies,
                    self._describe_sets,
                    corpus.schema_with(SET_SCHEMA),
                )
            )

    def _describe_sets(self, part: pa.Table, inbox: pa.Table) -> pa.Table:
        block = Block.read(part)
        sets = shingle_sets(block, self.n_words)
        shingles = np.concatenate(sets)
        sizes = np.array([len(shingle_set) for shingle_set in sets])
        (counts,) = expand_responses(shingles, inbox) or [EMPTY_HASHES]
        offsets = lengths_to_offsets(sizes)
        is_shared = counts > 1
        n_shared = row_sums(is_shared, offsets)

        digests = [None] * len(sets)
        rarity = np.zeros(len(sets))
        row_by_digest = {}
        for row in np.flatnonzero(
            (sizes > 0) & (100 * n_shared >= self.percent * sizes)
        ):
            digests[row] = xxhash.xxh3_128_digest(sets[row])
            rarity[row] = np.mean(1 / counts[offsets[row] : offsets[row + 1]])
            row_by_digest[digests[row]] = row
        stores_set = np.isin(np.arange(len(sets)), list(row_by_digest.values()))
        shared = to_list_array(
            shingles[is_shared & stores_set.repeat(sizes)].view(np.int64),
            lengths_to_offsets(n_shared * stores_set),
        )
        bitmaps = [
            parities(shared[row].values.to_numpy().view(np.uint64))
            for row in np.flatnonzero(stores_set)
        ]
        bitmaps = to_list_array(
            np.array(bitmaps, np.int64).ravel(),
            lengths_to_offsets(PARITY_WORDS * stores_set),
        )
        metadata = {
            "size": sizes,
            "n_shared": n_shared,
            "rarity": rarity,
            "digest": pa.array(digests, pa.binary()),
        }
        return block.with_columns({**metadata, "shared": shared, "parities": bitmaps})

    def _distinct_sets(
        self, sets: DataFrame, scratch: ScratchDir
    ) -> tuple[DataFrame, Routing]:
        """Return one ``node`` per distinct set that can match, stored by part, and the routing for signatures."""
        # A set has up to two signatures per shingle. Use enough parts to keep all cores busy.
        n_signatures = 2 * sets.agg(total(F.size("shared"))).first()[0]
        n_cores = sets.sparkSession.sparkContext.defaultParallelism
        routing = Routing.for_keys(n_signatures, self.keys_per_shard, n_cores)
        n_parts = routing.n_shards
        agg_exprs = [
            F.max(name).alias(name)
            for name in ("size", "n_shared", "rarity", "shared", "parities")
        ]
        nodes = (
            sets.filter("digest IS NOT NULL")
            .groupBy("digest")
            .agg(F.min("document").alias("document"), *agg_exprs)
        )
        partitioned = nodes.withColumn(
            "part", pmod(xxhash64("digest"), lit(n_parts))
        ).repartition(n_parts, "part")
        return (
            scratch.store_by(
                partitioned.withColumn("node", monotonically_increasing_id()), "part"
            ),
            routing,
        )

    def _banded_signatures(self, nodes: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (row index, signatures) for each row's own size band and any higher band that could contain a match."""
        for row, (size, shared) in enumerate(
            zip(nodes["size"].to_pylist(), nodes["shared"], strict=True)
        ):
            shingles = shared.values.to_numpy().view(np.uint64)
            max_match_size = max(
                size, len(shingles) * (100 + self.percent) // self.percent - size
            )
            min_band, max_band = (
                ((set_size - 1) // MIN_BAND_SIZE).bit_length()
                for set_size in (size, max_match_size)
            )
            for band in range(min_band, max_band + 1):
                yield row, compute_signatures(
                    shingles, (MIN_BAND_SIZE << band) * (100 - self.percent) // 100 + 1
                )

    def _probes(self, nodes: DataFrame, routing: Routing) -> DataFrame:
        """Prefix-filter each node's signatures, keeping those that could be the rarest one shared with a match."""

        def extract_signatures(part: pa.Table) -> np.ndarray:
            return np.concatenate(
                [signatures for _, signatures in self._banded_signatures(part)]
            )

        def select_probes(part: pa.Table, inbox: pa.Table) -> pa.Table:
            rows, band_signatures = zip(*self._banded_signatures(part), strict=True)
            (all_counts,) = expand_responses(np.concatenate(band_signatures), inbox)
            band_counts = np.split(
                all_counts,
                lengths_to_offsets([len(signatures) for signatures in band_signatures])[
                    1:-1
                ],
            )
            max_differences = (
                100 * part["n_shared"].to_numpy() // self.percent
                - part["size"].to_numpy()
            )
            selected = []
            for row, signatures, counts in zip(
                rows, band_signatures, band_counts, strict=True
            ):
                order = np.lexsort((signatures, counts))
                lower_bounds = difference_lower_bounds(order)
                probes = np.stack(
                    [
                        np.full(len(signatures), row),
                        signatures[order].view(np.int64),
                        lower_bounds,
                    ]
                )
                selected.append(
                    probes[
                        :, (lower_bounds <= max_differences[row]) & (counts[order] > 1)
                    ]
                )
            probe_rows, probe_signatures, lower_bounds = np.concatenate(
                selected, axis=1
            )
            metadata = part.select(["node", "size", "n_shared", "rarity"]).take(
                probe_rows
            )
            return metadata.append_column(
                "signature", [probe_signatures]
            ).append_column("proven", [lower_bounds])

        return cogroup_parts(
            nodes,
            count_key_frequencies(nodes, extract_signatures, routing),
            select_probes,
            PROBE_SCHEMA,
        )

    @staticmethod
    def _central_pairs(probes: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Pair each node with the lowest-rarity node that shares a signature with it. The pairs form a forest."""
        least_rare = F.min(struct("rarity", "node")).alias("central")
        central_nodes = (
            probes.groupBy("signature")
            .agg(least_rare, count("*").alias("n"))
            .filter("n > 1")
        )
        candidates = probes.join(
            with_merge_hint(scratch.store(central_nodes)), "signature"
        ).filter("node != central.node")
        return candidates.groupBy(col("node").alias("left")).agg(
            F.min("central").node.alias("right")
        )

    def _remaining_pairs(
        self, probes: DataFrame, nodes: DataFrame, roots: DataFrame, scratch: ScratchDir
    ) -> DataFrame:
        """Return all cross-component candidate pairs that share a signature and could still meet the threshold.

        The left side of the join excludes each signature's largest component, so pairs within it are never generated.
        """
        probes = scratch.store(with_root(probes.drop("rarity"), roots, "node", "root"))
        by_signature = probes.groupBy("signature", "root").count().groupBy("signature")
        cross_component = by_signature.agg(
            max_by("root", "count").alias("largest"), count("*").alias("n")
        ).filter("n > 1")
        candidates = probes.join(
            with_merge_hint(scratch.store(cross_component)), "signature"
        )
        candidates = scratch.store(
            candidates.join(with_merge_hint(nodes.select("node", "parities")), "node")
        )

        a, b = (col(side) for side in "ab")

        def can_meet_threshold(n_differences: Column) -> Column:
            """Check whether the pair can be similar given ``n_differences`` between its shared shingles."""
            max_overlap = least(
                a.n_shared,
                b.n_shared,
                floor((a.n_shared + b.n_shared - n_differences) / 2),
            )
            return self._is_similar(max_overlap, a.size + b.size)

        hamming_distance = sum(
            bit_count(a.parities[i].bitwiseXOR(b.parities[i]))
            for i in range(PARITY_WORDS)
        )
        needs_comparison = (a.root != b.root) & (
            (b.root == a.largest) | (a.node < b.node)
        )
        left_candidates = candidates.filter("root != largest").select(
            struct("*").alias("a")
        )
        pairs = left_candidates.join(
            with_merge_hint(candidates.select(struct("*").alias("b"))),
            (a.signature == b.signature)
            & needs_comparison
            & can_meet_threshold(greatest(a.proven, b.proven))
            & can_meet_threshold(hamming_distance),
        )
        return pairs.select(a.node.alias("left"), b.node.alias("right")).distinct()

    def _is_similar(self, overlap: Column, sum_of_sizes: Column) -> Column:
        return overlap * (100 + self.percent) >= sum_of_sizes * self.percent

    def _links(self, pairs: DataFrame, nodes: DataFrame) -> DataFrame:
        """Verify candidate ``pairs``, keeping those whose exact Jaccard similarity meets the threshold."""
        for side in ("left", "right"):
            sets = nodes.select("node", "size", "shared").toDF(
                side, f"{side}_size", f"{side}_shared"
            )
            pairs = pairs.join(with_merge_hint(sets), side)
        overlap = F.size(array_intersect("left_shared", "right_shared")).cast("long")
        is_similar = self._is_similar(overlap, col("left_size") + col("right_size"))
        return pairs.filter(is_similar).select("left", "right")
