"""An exact n-gram Jaccard self-join that generates candidate pairs from R-trees of count vectors.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Prefix filtering: similar sets share one of their rarest shingles, so each representative is assigned to one
   *bucket* per such shingle. Buckets only determine where a pair is compared. Those with identical members are
   deduplicated.
3. Each bucket is split into *tiles* of bounded size. A tile's count vectors are indexed in an R-tree, which returns
   the pairs whose overlap upper bound (the sum of element-wise minima) can still meet the similarity threshold.
4. The candidate pairs are verified against the words of their texts.

Connected components are found in two passes. The first checks only each set's best candidate, which connects a large
cluster of near-duplicates with one edge per member. The second exhaustively checks all pairs not yet connected.
"""

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowmint.errors import RowmintError
from rowmint.llm.components import connected_components
from rowmint.llm.count_tree import PackedRTree, Points
from rowmint.llm.frames import (
    broadcast_if_small,
    select_id_and_text,
    materialize,
    semi_join_ids,
    anti_join_ids,
)
from rowmint.llm.shingles import (
    compute_shingle_digests,
    compute_shingle_profiles,
    shingle_set,
)
from rowmint.llm.words import find_run_boundaries

_MIN_RANK = f"bigint('{-(1 << 63)}')"
_MAX_BROADCAST_VECTORS = 100_000


class JaccardJoin:
    """Find the pairs in `docs` whose shingle sets satisfy 100 * intersection >= `percent` * union.

    A document's shingles are its distinct n-grams of `width` words, with A-Z lowercased. A shorter text is a single
    shingle. A text that is null or has no words has an empty set and never matches. Rows with a null id never match
    either. Rows that share an id are treated as one document, which matches if any of its texts does. The threshold
    is inclusive. Empty input returns no rows, and other columns are ignored.

    `groups` (the count vector length) and `tile` (the number of points per R-tree) affect only performance.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        groups: int = 32,
        tile: int = 512,
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise RowmintError("width must be at least 1, and percent from 1 to 100")
        self._width = width
        self._percent = percent
        self._tile = tile
        texts = select_id_and_text(docs)

        self._members = materialize(
            _with_representatives(compute_shingle_digests(texts, width)), "members"
        )
        representatives = _get_representative_texts(texts, self._members)
        total_shingles = (
            self._members.filter("doc_id = representative_id")
            .agg(F.sum("n_shingles"))
            .first()[0]
            or 0
        )

        profiles = compute_shingle_profiles(
            representatives, width, percent, groups, total_shingles
        )
        self._profiles = materialize(
            profiles.withColumn("point", F.monotonically_increasing_id()), "profiles"
        )
        self._entries = materialize(
            _build_bucket_entries(self._profiles, percent), "buckets"
        )
        self._texts = materialize(
            semi_join_ids(representatives, self._profiles), "candidate-texts"
        )

    def members(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `representative_id` (the lowest id with the same set) per input row."""
        return self._members

    def pairs(self) -> DataFrame:
        """Return all matching pairs of representatives, as `left_id` < `right_id` and their `similarity`.

        The number of pairs is quadratic in the size of a near-duplicate cluster. `components` avoids enumerating them.
        """
        candidates = self._all_candidates(
            self._entries.withColumn("label", F.col("doc_id"))
        )
        return (
            self._verified(candidates)
            .groupBy("left_id", "right_id")
            .agg(F.max("similarity").alias("similarity"))
        )

    def components(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id` (the lowest id in the connected component) per input row."""
        duplicate_edges = self._members.selectExpr(
            "representative_id AS left_id", "doc_id AS right_id"
        )
        components = connected_components(
            duplicate_edges.union(
                self._verified(self._best_candidates()).drop("similarity")
            )
        )

        labelled = _with_components(self._entries, components).withColumnRenamed(
            "component_id", "label"
        )
        new_edges = materialize(
            self._verified(self._all_candidates(labelled)).drop("similarity"), "links"
        )
        if new_edges.count():
            components = connected_components(new_edges.union(components))
        return _with_components(self._members, components).select(
            "doc_id", "n_shingles", "component_id"
        )

    def _best_candidates(self) -> DataFrame:
        """Return each set's best candidate among the sets in its tiles with a lower fraction of unshared shingles.

        The set with the lowest fraction in a bucket is replicated to all of the bucket's tiles to connect them.
        """
        rank_expr = "shiftleft(1000L * (size - shared) DIV size, 52) + shiftrightunsigned(xxhash64(doc_id), 12)"
        ranked = self._entries.withColumn("rank", F.expr(rank_expr))
        n_tiles = F.ceil(F.count("*") / self._tile)
        buckets = ranked.groupBy("token").agg(
            n_tiles.alias("tiles"), F.min("rank").alias("top")
        )
        tiles_expr = "IF(rank = top, sequence(0, tiles - 1), array(pmod(xxhash64(point, token), tiles)))"
        tiled_entries = ranked.join(
            broadcast_if_small(materialize(buckets, "tiles")), "token"
        ).selectExpr(
            "*",
            f"explode({tiles_expr}) AS tree",
            "0 AS batch",
            "true AS indexed",
            "true AS probing",
        )
        candidates_by_doc = self._search(tiled_entries, best_only=True).groupBy(
            "right_id"
        )
        return candidates_by_doc.agg(
            F.expr("max_by(left_id, (bound, left_id)) AS left_id")
        )

    def _all_candidates(self, labelled: DataFrame) -> DataFrame:
        """Return all pairs with different labels that the R-trees cannot prune.

        Sets with a bucket's most frequent label are indexed but never used as probes. The cost is therefore the
        bucket size times the number of remaining sets, and buckets with a single label are skipped.
        """
        buckets = (
            labelled.groupBy("token", "label")
            .count()
            .groupBy("token")
            .agg(
                F.max_by("label", "count").alias("main"),
                F.expr(f"ceil(sum(count) / {self._tile}) AS trees"),
                F.expr(f"ceil((sum(count) - max(count)) / {self._tile}) AS batches"),
            )
        )
        rank_expr = f"CASE label WHEN main THEN {_MIN_RANK} WHEN {_MIN_RANK} THEN main ELSE label END"
        entries = labelled.join(
            broadcast_if_small(materialize(buckets.filter("batches > 0"), "tiles")),
            "token",
        )
        entries = entries.withColumn("rank", F.expr(rank_expr))
        salt = "pmod(xxhash64(point), {}) AS {}".format
        replicate = "explode(sequence(0, {} - 1)) AS {}".format
        minority_entries = entries.filter("label != main")
        indexed = entries.selectExpr(
            "*", salt("trees", "tree"), replicate("batches", "batch"), "true AS indexed"
        )
        probes = minority_entries.selectExpr(
            "*",
            replicate("trees", "tree"),
            salt("batches", "batch"),
            "false AS indexed",
        )
        pairs = self._search(
            indexed.union(probes).withColumn("probing", ~F.col("indexed")),
            best_only=False,
        )
        ordered = pairs.selectExpr(
            "least(left_id, right_id) AS left_id",
            "greatest(left_id, right_id) AS right_id",
        )
        return ordered.distinct()

    def _search(self, tiled_entries: DataFrame, best_only: bool) -> DataFrame:
        vectors = broadcast_if_small(
            self._profiles.select("point", "counts"), _MAX_BROADCAST_VECTORS
        )
        points = F.collect_list(
            F.struct("doc_id", "indexed", "probing", *Points._fields)
        ).alias("points")
        tiles = (
            tiled_entries.join(vectors, "point")
            .groupBy("token", "tree", "batch")
            .agg(points)
            .select("points")
        )
        search = partial(_search_tiles, self._percent, best_only)
        return tiles.mapInArrow(search, "left_id long, right_id long, bound double")

    def _verified(self, candidates: DataFrame) -> DataFrame:
        pairs = candidates = materialize(candidates, "candidates")
        for side in ("right", "left"):
            texts = semi_join_ids(
                self._texts, candidates.selectExpr(f"{side}_id AS doc_id")
            )
            pairs = pairs.join(
                texts.selectExpr(
                    f"doc_id AS {side}_id", f"binary(text) AS {side}_text"
                ),
                f"{side}_id",
            )
        verify = partial(_verify_candidates, self._width, self._percent)
        return pairs.mapInArrow(
            verify, "left_id long, right_id long, similarity double"
        )


def _with_representatives(digests: DataFrame) -> DataFrame:
    digests = materialize(digests, "set-digests")
    non_empty = digests.filter("n_shingles > 0")
    groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("least"), F.count("*").alias("n")
    )
    duplicate_groups = broadcast_if_small(
        materialize(groups.filter("n > 1"), "copied-sets")
    )
    representative_expr = (
        "IF(doc_id IS NULL, NULL, nvl(least, doc_id)) AS representative_id"
    )
    return digests.join(duplicate_groups, "digest", "left").selectExpr(
        "doc_id", "n_shingles", representative_expr
    )


def _get_representative_texts(texts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the representatives' distinct rows. Only rows with a duplicate id are shuffled for deduplication."""
    id_stats = members.groupBy("doc_id").agg(
        F.expr("any(doc_id = representative_id) AS stays"), F.count("*").alias("n")
    )
    duplicates = materialize(id_stats.filter("stays IS NOT TRUE OR n > 1"), "copies")
    return anti_join_ids(texts, duplicates).union(
        semi_join_ids(texts, duplicates.filter("stays")).distinct()
    )


def _with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(components), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _build_bucket_entries(profiles: DataFrame, percent: int) -> DataFrame:
    """Return one row per set and bucket. `reach` is the number of the set's tokens from the bucket's token onwards.

    A pair only needs to be found under its first common token, where both `reach` values are at least the overlap.
    Among buckets with identical members, only the first can be that of a pair's first common token.
    """
    entries = profiles.selectExpr(
        "point",
        "doc_id",
        "size",
        "shared",
        "posexplode(array_distinct(prefix)) AS (at, token)",
    ).withColumn("reach", F.expr("shared - at"))
    members_fingerprint = F.expr(
        "struct(count(*) AS sets, min(point), bit_xor(xxhash64(point))) AS members"
    )
    buckets = (
        entries.groupBy("token")
        .agg(members_fingerprint, F.min("size").alias("smallest"))
        .filter("members.sets > 1")
        .groupBy("members", "smallest")
        .agg(F.min("token").alias("token"))
        .drop("members")
    )
    return (
        entries.join(broadcast_if_small(materialize(buckets, "tokens")), "token")
        .filter(
            f"{100 + percent}L * reach >= {percent}L * size + {percent}L * smallest"
        )
        .drop("at", "smallest")
    )


def _search_tiles(
    percent: int, best_only: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch["points"].flatten()
        doc_ids, indexed, probing, size, reach, rank = (
            rows.field(name).to_numpy(zero_copy_only=False)
            for name in ("doc_id", "indexed", "probing", "size", "reach", "rank")
        )
        points = Points(
            rows.field("counts").flatten().to_numpy().reshape(len(rows), -1),
            size,
            reach,
            rank,
        )
        offsets = batch["points"].offsets.to_numpy()

        buffer, n_buffered = [], 0
        for start, end in zip(offsets, offsets[1:]):
            tree_rows, probe_rows = (
                start + np.flatnonzero(mask[start:end]) for mask in (indexed, probing)
            )
            for probe, candidate, bound in PackedRTree(points.take(tree_rows)).search(
                points.take(probe_rows), percent
            ):
                if best_only:
                    order = np.lexsort((rank[tree_rows[candidate]], -bound, probe))
                    best = order[find_run_boundaries(probe[order])[:-1]]
                    probe = probe[best]
                    candidate = candidate[best]
                    bound = bound[best]
                buffer.append(
                    (doc_ids[tree_rows[candidate]], doc_ids[probe_rows[probe]], bound)
                )
                n_buffered += len(bound)
            if buffer and (n_buffered > 100_000 or end == offsets[-1]):
                yield pa.record_batch(
                    [np.concatenate(chunks) for chunks in zip(*buffer)],
                    ["left_id", "right_id", "bound"],
                )
                buffer, n_buffered = [], 0


def _verify_candidates(
    width: int, percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    get_shingles = lru_cache(8)(partial(shingle_set, width=width))
    for batch in batches:
        intersection, union = np.zeros((2, len(batch)), np.int64)
        for row, texts in enumerate(zip(batch["left_text"], batch["right_text"])):
            left, right = (get_shingles(text.as_py()) for text in texts)
            intersection[row] = len(left & right)
            union[row] = len(left) + len(right) - intersection[row]
        pairs = batch.select(["left_id", "right_id"]).append_column(
            "similarity", pa.array(intersection / union.clip(1))
        )
        yield pairs.filter((union > 0) & (100 * intersection >= percent * union))
