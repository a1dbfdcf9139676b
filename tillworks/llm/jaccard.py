"""Exact Jaccard self-join on word shingles, using grouped prefix filtering (Bouros, Ge and Mamoulis, 2012).

With shingles in a global order, rarest first, two sets can only be similar if their short prefixes share
a shingle. Shingles that appear in only one prefix are pruned. Sets with the same size and pruned prefix
form a *group*, as most near-duplicates of a text do. Group pairs are filtered by size, position and
parity, and only the remaining candidates are expanded into member pairs and verified against the text.

Thousands of near-duplicates produce millions of edges, but few are needed to determine the connected
components. The join therefore first verifies edges from each set to its likeliest representatives. It
then joins all groups that share a prefix shingle, skipping members that are already connected.
Candidates are never capped, so the components are exactly those of the full similarity graph.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm import words as W
from tillworks.llm.counters import BloomFilter, count_slots
from tillworks.llm.frames import (
    digest,
    select_key_and_text,
    row_key,
    checkpoint_to_storage,
)
from tillworks.operators.graph import connected_components
from tillworks.operators.joins import lookup_join

# A set's parity bitmap has one bit per hash bucket, which is 1 if the bucket holds an odd number of its shingles.
PARITY_WORDS = 16
PARITY_BITS = 64 * PARITY_WORDS
# A group's parity summary is copied to each of its postings, so it is XOR-folded into fewer 64-bit words.
GROUP_PARITY_WORDS = 4

PROFILE_SCHEMA = "size long, set_digest binary, prefix array<long>, parity array<long>"


@dataclass(frozen=True)
class Similarity:
    """Similarity settings: two texts match if their shingles' Jaccard similarity is at least ``percent`` / 100.

    A shingle is ``shingle_words`` consecutive ASCII-lowercased words. A shorter text is a single shingle,
    and a text with no words has no shingles and never matches. Shingles are ordered using a frequency
    sketch of ``sketch_counters`` counters; a larger sketch yields fewer candidates but the same results.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_counters: int = 1 << 22

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle needs a word, and percent must be from 1 to 100"
            )

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        words = text.lower().split()
        return set(
            zip(
                *(words[shift:] for shift in range(min(self.shingle_words, len(words))))
            )
        )

    def links(self, left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and 100 * overlap >= self.percent * (
            len(left) + len(right) - overlap
        )


@dataclass(frozen=True)
class _HashedTexts:
    """64-bit word and shingle hashes for a batch of texts. ``starts`` and ``widths`` give each shingle's word span."""

    words: np.ndarray
    shingles: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> _HashedTexts:
        words = W.Words.of(pc.ascii_lower(texts))
        hashes = W.hash_strings(words.values)
        widths = np.minimum(words.counts, shingle_words)
        counts = words.counts - widths + (widths > 0)
        starts = W.concat_ranges(words.bounds[:-1], counts)
        shingles = np.empty(counts.sum(), np.uint64)
        for width in set(widths.tolist()) - {0}:
            width_mask = np.repeat(widths == width, counts)
            shingles[width_mask] = W.sliding_reduce(hashes, width)[starts[width_mask]]
        return cls(
            hashes,
            shingles,
            starts,
            np.repeat(widths, counts),
            W.counts_to_bounds(counts),
        )


def _slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return (hashes % num_slots).view(np.int64)


@dataclass(frozen=True)
class _ShingleOrder:
    """A global shingle order, rarest first, based on a corpus-wide frequency sketch. Grades are log-scaled counts.

    A fixed-size sketch only detects shingles above its noise floor, such as those in repeated passages.
    These sort last. The rest are ordered by the frequency of their words, which works at any corpus size.
    """

    word_grades: np.ndarray
    excess_grades: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, similarity: Similarity) -> _ShingleOrder:
        num_shingle_slots = similarity.sketch_counters
        num_word_slots = similarity.sketch_counters // 4 + 1

        def iter_slots(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
            for row_slice in W.iter_slices(batch["text"]):
                hashed = _HashedTexts.of(
                    batch["text"][row_slice].fill_null(""), similarity.shingle_words
                )
                yield from (
                    _slots(hashed.shingles, num_shingle_slots),
                    num_shingle_slots + _slots(hashed.words, num_word_slots),
                )

        counts = count_slots(
            texts.select("text"), iter_slots, num_shingle_slots + num_word_slots
        ).astype(np.float32)
        noise = np.median(counts[:num_shingle_slots])
        counts[:num_shingle_slots] -= noise + 4 * np.sqrt(noise) + 1
        grades = np.minimum(3 * np.log2(1 + counts.clip(0)), 127).astype(np.uint8)
        return cls(grades[num_shingle_slots:], grades[:num_shingle_slots])

    def ranks(self, hashed: _HashedTexts) -> np.ndarray:
        """Return a sort key for each shingle: an 8-bit frequency grade followed by 56 bits of its hash."""
        cum_grades = W.counts_to_bounds(
            self.word_grades[_slots(hashed.words, len(self.word_grades))]
        )
        mean_word_grades = (
            cum_grades[hashed.starts + hashed.widths] - cum_grades[hashed.starts]
        ) // hashed.widths
        excess = self.excess_grades[_slots(hashed.shingles, len(self.excess_grades))]
        return (
            np.where(excess > 0, 128 + excess, mean_word_grades).astype(np.uint64) << 56
            | hashed.shingles >> 8
        )


def _build_profiles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``node`` id, ``key``, and shingle set ``size``, ``set_digest``, ``prefix`` and ``parity``."""
    order = _ShingleOrder.of(texts, similarity)

    def compute_profiles(batch: pa.Array) -> pa.Array:
        hashed = _HashedTexts.of(batch, similarity.shingle_words)
        sizes = []
        digests = []
        prefixes = []
        parities = []
        for ranks in map(np.sort, np.split(order.ranks(hashed), hashed.bounds[1:-1])):
            ranks = np.append(ranks[:-1][ranks[:-1] != ranks[1:]], ranks[-1:]).view(
                np.int64
            )
            bucket_counts = np.bincount(ranks % PARITY_BITS, minlength=PARITY_BITS)
            sizes.append(len(ranks))
            digests.append(hashlib.sha256(ranks).digest()[:16])
            prefixes.append(ranks[: len(ranks) * (100 - similarity.percent) // 100 + 1])
            parities.append(
                np.packbits(bucket_counts.astype(np.uint8) & 1).view(np.int64)
            )
        return W.record(
            size=pa.array(sizes, pa.int64()),
            set_digest=pa.array(digests, pa.binary()),
            prefix=pa.array(prefixes, pa.list_(pa.int64())),
            parity=pa.array(parities, pa.list_(pa.int64())),
        )

    @F.arrow_udf(PROFILE_SCHEMA)
    def profile_udf(batch: pa.Array) -> pa.Array:
        return W.map_slices(compute_profiles, batch)

    profiles = texts.select("key", profile_udf("text").alias("profile"))
    return checkpoint_to_storage(
        profiles.select(
            F.monotonically_increasing_id().alias("node"), "key", "profile.*"
        )
    )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Keep one profile per distinct non-empty set. Map-side aggregation avoids skew from heavily duplicated sets."""
    profile_aggs = [F.first(name).alias(name) for name in ("size", "prefix", "parity")]
    id_aggs = [F.min(name).alias(name) for name in ("node", "key")]
    return checkpoint_to_storage(
        profiles.filter("size > 0").groupBy("set_digest").agg(*id_aggs, *profile_aggs)
    )


def _group_candidate_sets(sets: DataFrame) -> DataFrame:
    """Return the sets that share a prefix shingle with another set, each with its pruned ``prefix`` and ``group``."""
    postings = sets.select("node", F.posexplode("prefix").alias("position", "shingle"))
    shared_shingles = checkpoint_to_storage(
        postings.groupBy("shingle").count().filter("count > 1").select("shingle")
    )
    return checkpoint_to_storage(
        lookup_join(postings, shared_shingles, "shingle", "left_semi")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(position, shingle))) AS prefix"))
        .join(sets.select("node", "key", "size", "parity"), "node")
        .withColumn("group", digest(F.struct("size", "prefix").cast("string")))
    )


def _build_postings(groups: DataFrame, *columns: str) -> DataFrame:
    """Explode prefixes to one row per ``shingle``, with the set ``size`` and ``rest``, the count from that shingle on."""
    exploded = groups.select(*columns, "size", F.inline("prefix"))
    return exploded.select(
        "shingle", *columns, "size", (F.col("size") - F.col("position")).alias("rest")
    )


def _add_other_prefix(df: DataFrame, *excluded_columns: str) -> DataFrame:
    return df.toDF(
        *(name if name in excluded_columns else f"other_{name}" for name in df.columns)
    )


def _passes_position_filter(similarity: Similarity) -> Column:
    """Size and position filter: overlap cannot exceed either set's remaining size at their first common shingle."""
    percent = similarity.percent
    return F.expr(
        f"{100 + percent} * least(rest, other_rest) >= {percent} * (size + other_size)"
    )


def _passes_count_filter(similarity: Similarity) -> Column:
    """Count filter: overlap cannot exceed the prefix overlap plus the length of the longer suffix."""
    percent = similarity.percent
    max_size = "greatest(size, other_size)"
    prefix_overlap = "array_size(array_intersect(prefix.shingle, other_prefix.shingle))"
    suffix_length = f"{max_size} - {max_size} * {100 - percent} DIV 100 - 1"
    return F.expr(
        f"{100 + percent} * ({prefix_overlap} + {suffix_length}) >= {percent} * (size + other_size)"
    )


def _passes_parity_filter(similarity: Similarity) -> Column:
    """Parity filter: the bitmaps' Hamming distance is a lower bound on the size of the sets' symmetric difference."""
    return _within_hamming_bound(
        (f"parity[{word}] ^ other_parity[{word}]" for word in range(PARITY_WORDS)),
        similarity,
    )


def _passes_group_parity_filter(similarity: Similarity) -> Column:
    """Group-level parity filter, comparing only the bits that are constant within each group."""
    words = range(GROUP_PARITY_WORDS)
    return _within_hamming_bound(
        (
            f"(ones[{w}] ^ other_ones[{w}]) & ~(mixed[{w}] | other_mixed[{w}])"
            for w in words
        ),
        similarity,
    )


def _within_hamming_bound(xor_exprs: Iterable[str], similarity: Similarity) -> Column:
    distance = " + ".join(f"bit_count({expr})" for expr in xor_exprs)
    return F.expr(
        f"{100 + similarity.percent} * ({distance}) <= {100 - similarity.percent} * (size + other_size)"
    )


def _group_parity_aggs() -> list[Column]:
    """Return aggregates for the XOR-folded parity bits set in all members (``ones``) and in only some (``mixed``)."""
    folded_words = [
        " ^ ".join(
            f"parity[{word}]"
            for word in range(offset, PARITY_WORDS, GROUP_PARITY_WORDS)
        )
        for offset in range(GROUP_PARITY_WORDS)
    ]
    return [
        F.array(*(F.expr(f"bit_and({word})") for word in folded_words)).alias("ones"),
        F.array(
            *(F.expr(f"bit_and({word}) ^ bit_or({word})") for word in folded_words)
        ).alias("mixed"),
    ]


def _pair_with_representatives(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each set with its group's representative and the most central representative of each prefix shingle.

    The most central one has the smallest fraction of rarer shingles; among near-duplicates, that is the original.
    """
    groups = checkpoint_to_storage(
        members.groupBy("group").agg(
            F.min("node").alias("node"), *_group_profile_aggs()
        )
    )
    postings = _build_postings(groups, "group", "node")
    centre_agg = F.expr("max(struct(rest / size AS share, node, size, rest)) AS centre")
    centres = (
        postings.groupBy("shingle")
        .agg(centre_agg)
        .select("shingle", "centre.node", "centre.size", "centre.rest")
    )
    candidates = lookup_join(
        postings, _add_other_prefix(centres, "shingle"), "shingle", "inner"
    ).filter(_passes_position_filter(similarity))
    representatives = checkpoint_to_storage(
        candidates.select("group", "other_node")
        .union(groups.select("group", "node"))
        .distinct()
    )

    sets = members.select("group", "node", "key", "size", "parity")
    pairs = lookup_join(sets, representatives, "group", "inner").filter(
        "node != other_node"
    )
    return pairs.join(_add_other_prefix(sets), "other_node").filter(
        _passes_parity_filter(similarity)
    )


def _group_profile_aggs() -> list[Column]:
    return [F.first(name).alias(name) for name in ("size", "prefix")]


def _pair_across_components(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return all pairs of sets that pass the filters and belong to different components.

    Among the groups that share a shingle, such a pair has at least one side outside the largest
    component, so only the groups outside it are joined against the rest.
    """
    subgroups = checkpoint_to_storage(
        members.groupBy("group", "component").agg(
            *_group_profile_aggs(), *_group_parity_aggs()
        )
    )
    postings = _build_postings(subgroups, "group", "component", "ones", "mixed")
    cross_component_shingles = checkpoint_to_storage(
        postings.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.expr("max_by(component, count) AS largest"),
            F.count("*").alias("components"),
        )
        .filter("components > 1")
        .drop("components")
    )
    candidate_postings = checkpoint_to_storage(
        lookup_join(postings, cross_component_shingles, "shingle", "inner")
    )
    minority_postings = _add_other_prefix(
        candidate_postings.filter("component != largest").drop("largest"), "shingle"
    )
    group_pairs = (
        lookup_join(candidate_postings, minority_postings, "shingle", "inner")
        .filter("component = largest OR component < other_component")
        .filter(
            _passes_position_filter(similarity)
            & _passes_group_parity_filter(similarity)
        )
        .select("group", "component", "other_group", "other_component")
        .distinct()
    )
    sets = members.select(
        "group", "component", "node", "key", "size", "parity", "prefix"
    )
    return (
        group_pairs.join(sets, ["group", "component"])
        .join(_add_other_prefix(sets), ["other_group", "other_component"])
        .filter(_passes_parity_filter(similarity) & _passes_count_filter(similarity))
    )


def _verify_pairs(
    pairs: DataFrame, id_column: str, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Check each pair's exact Jaccard similarity and return matches as edges (``a``, ``b``) of ``id_column`` values."""

    @F.arrow_udf("boolean")
    def is_similar_udf(left: pa.Array, right: pa.Array) -> pa.Array:
        results = []
        cached_text = None
        cached_shingles = set()
        for text, other_text in zip(
            left.cast(pa.large_binary()), right.cast(pa.large_binary()), strict=True
        ):
            if other_text != cached_text:
                cached_text = other_text
                cached_shingles = similarity.shingles(other_text.as_py())
            results.append(
                similarity.links(similarity.shingles(text.as_py()), cached_shingles)
            )
        return pa.array(results, pa.bool_())

    pairs = checkpoint_to_storage(
        pairs.selectExpr(
            f"{id_column} AS a", f"other_{id_column} AS b", "key", "other_key"
        )
    )
    candidate_keys = pairs.selectExpr(
        "explode(array(key, other_key)) AS key"
    ).distinct()
    passes_bloom_filter = BloomFilter.of(
        candidate_keys.select(F.xxhash64("key").alias("hash")), "hash"
    ).passes(F.xxhash64("key"))
    # Avoid a semi join: Spark would push it below the Bloom filter and shuffle every text.
    texts = checkpoint_to_storage(
        texts.filter(passes_bloom_filter)
        .join(candidate_keys, "key")
        .dropDuplicates(["key"])
    )
    # Force a sort-merge join: near-duplicates compress so well that size on disk understates the broadcast size.
    texts = texts.hint("merge")
    text_pairs = lookup_join(
        pairs.join(texts, "key"),
        _add_other_prefix(texts),
        "other_key",
        "inner",
        key_source=pairs,
    )
    return checkpoint_to_storage(
        text_pairs.filter(is_similar_udf("text", "other_text")).select("a", "b")
    )


def _relabel_components(df: DataFrame, id_column: str, edges: DataFrame) -> DataFrame:
    """Set ``component`` to the connected component of the node in ``id_column``. Isolated nodes use their own id."""
    labels = connected_components(edges).selectExpr(
        f"node AS {id_column}", "component AS label"
    )
    return checkpoint_to_storage(
        lookup_join(df, labels, id_column)
        .withColumn("component", F.coalesce("label", id_column))
        .drop("label")
    )


def _assign_components(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``key``, ``size`` and ``component``, and each component's ``first`` key and ``n_rows``."""
    texts = select_key_and_text(docs)
    profiles = _build_profiles(texts, similarity)
    sets = _deduplicate_sets(profiles)
    members = _group_candidate_sets(sets)

    members = _relabel_components(
        members,
        "node",
        _verify_pairs(
            _pair_with_representatives(members, similarity), "node", texts, similarity
        ),
    )
    cross_component_edges = _verify_pairs(
        _pair_across_components(members, similarity), "component", texts, similarity
    )
    node_components = _relabel_components(
        members.select("node", "component"), "component", cross_component_edges
    )

    set_components = sets.join(node_components, "node", "left").selectExpr(
        "set_digest", "coalesce(component, node) AS component"
    )
    assignments = lookup_join(
        profiles.select("node", "key", "size", "set_digest"),
        set_components,
        "set_digest",
    )
    assignments = checkpoint_to_storage(
        assignments.selectExpr("key", "size", "coalesce(component, node) AS component")
    )
    first_key = F.expr("min(struct(key.doc_id IS NULL, key)).key AS first")
    return assignments, assignments.groupBy("component").agg(
        first_key, F.count("*").alias("n_rows")
    )


def find_similar_components(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Cluster near-duplicates and return each document's ``n_shingles``, ``component_id`` and ``component_size``.

    A connected component's id is its smallest non-null ``doc_id``. Repeated rows match like any other duplicates,
    rows that only share an id do not, and a null or empty text forms a singleton component.
    """
    assignments, components = _assign_components(docs, similarity)
    return lookup_join(assignments, components, "component", "inner").selectExpr(
        "key.doc_id AS doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "n_rows AS component_size",
    )


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets (``doc_id`` and a higher ``other_id``) and each document's ``set_id``.

    Documents with identical shingle sets are not expanded into pairs: their smallest non-null id represents
    them and is their ``set_id``. A text with no words has a null ``set_id``. Unlike the components, the
    number of pairs can be quadratic in the size of a near-duplicate cluster.
    """
    texts = select_key_and_text(docs)
    profiles = _build_profiles(texts, similarity)
    singletons = _group_candidate_sets(_deduplicate_sets(profiles)).withColumn(
        "component", F.col("node")
    )
    edges = _verify_pairs(
        _pair_across_components(singletons, similarity), "node", texts, similarity
    )
    edges = edges.selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct()

    set_ids = profiles.filter("size > 0").groupBy("set_digest")
    set_ids = checkpoint_to_storage(
        set_ids.agg(F.min("node").alias("node"), F.min("key.doc_id").alias("set_id"))
    )
    for side in ("a", "b"):
        edges = lookup_join(
            edges,
            set_ids.selectExpr(f"node AS {side}", f"set_id AS {side}_id"),
            side,
            "inner",
        )
    sorted_ids = F.array_sort(F.array("a_id", "b_id"))
    membership = lookup_join(
        profiles.select("key.doc_id", "set_digest"), set_ids, "set_digest"
    )
    return edges.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id")
    ), membership.select("doc_id", "set_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each component; see ``find_similar_components``.

    Ties on the id are broken by a hash of the text, then by a hash of the whole row.
    """
    _, components = _assign_components(docs, similarity)
    keyed_docs = docs.select(row_key(docs).alias("first"), F.struct("*").alias("row"))
    # A sort-merge join leaves the rows partitioned for the aggregation, so the texts are shuffled only once.
    canonical_docs = keyed_docs.join(
        components.select("first").distinct().hint("merge"), "first"
    )
    return (
        canonical_docs.groupBy("first")
        .agg(F.min_by("row", digest(F.to_json("row"))).alias("row"))
        .select("row.*")
    )
