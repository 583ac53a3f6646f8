"""Exact near-duplicate clustering by the Jaccard similarity of word shingles.

The join is a prefix filter with adaptive multi-match prefixes (Wang, Li and Feng, "Can we beat the
prefix filtering?", 2012). Given a global shingle order, if two sets need an overlap of ``a``, their
first ``m`` common shingles lie within the first ``n - a + m`` of either set of size ``n``. A prefix
that is ``m - 1`` longer than the minimum must therefore match ``m`` times. Each set chooses its own
``m``, trading longer posting lists for fewer pairs to verify, and a pair uses the smaller value.

When computing only connected components, no step drops a link that could merge two components, and
no step enumerates the pairs within one:

1. Deduplicate identical sets into a single node.
2. Prefilter nodes that overlap too little with the whole corpus, before shuffling any full set.
3. Order the remaining nodes' shingles by ascending frequency and choose their prefixes.
4. Verify each node against one centre node of its posting lists, which clusters a large group of
   near-duplicates with one comparison per member.
5. Run the prefix join to find all remaining candidates, between different components only.

When computing the similar pairs themselves, step 4 is skipped.
"""

import itertools
import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    inline,
    least,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from billfold.llm import arrays
from billfold.llm.runtime import (
    DOCUMENT_KEY,
    document_key,
    map_by_bytes,
    stored,
    stores_result,
    unwrap_struct,
    to_utf8_bytes,
)
from billfold.llm.words import compute_shingle_hashes
from billfold.operators.components import find_connected_components
from billfold.operators.joins import null_safe_join
from billfold.shipping import ship_package

# The prefilter extends each prefix by the set size divided by this value.
_PREFILTER_DIVISOR = 8
# Initial clustering stops at this many pairs per posting, or after this many attempts fail to halve
# the pair count.
_PAIRS_PER_POSTING, _MAX_SETBACKS = 16, 3
_POSTING_LIST_FIELDS = ["others", "shingle", "weight", "mean_size"]


@dataclass(frozen=True)
class JaccardJoin:
    """Similarity criteria and cost model for the join. The cost model never affects the result.

    ``verify_cost`` is the cost of verifying one shingle relative to scanning one posting, and
    ``max_matches`` is the maximum number of matches that a prefix may be extended to require.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_matches: int = 8
    verify_cost: float = 0.05

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or min(self.shingle_words, self.max_matches) < 1:
            raise ValueError(
                "The threshold lies in (0, 1], and the counts are at least 1."
            )

    @property
    def share(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def smallest_partner(self, size: str) -> str:
        """Return SQL for the minimum size of a similar set, which is also the minimum overlap."""
        return _ceil_fraction_sql(self.share, size)

    def overlap(self, size: str, other_size: str) -> str:
        """Return SQL for the overlap required between two sets of the given sizes."""
        return _ceil_fraction_sql(
            self.share / (1 + self.share), f"{size} + {other_size}"
        )


def _ceil_fraction_sql(fraction: Fraction, count: str) -> str:
    return f"((({count}) * {fraction.numerator} + {fraction.denominator - 1}) DIV {fraction.denominator})"


def _ceil_fraction(fraction: Fraction, counts: np.ndarray) -> np.ndarray:
    return -(-counts * fraction.numerator // fraction.denominator)


def find_similarity_components(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` in rows.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words
    than the shingle size forms a single shingle. ``component_id`` is the smallest id in the
    connected component. Shingles are compared by 64-bit hashes.

    Null, empty and blank texts match nothing. Duplicate rows and ids each produce an output row
    based on their own text. Rows with a null id are matched normally, but null ids are ignored when
    choosing the ``component_id``. Other columns are ignored.
    """
    return _assign_components(docs, join).selectExpr(
        "doc_id", "size AS n_shingles", "component_id", "component_size"
    )


def without_near_duplicates(
    docs: DataFrame, join: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest ``doc_id``, with all columns.

    Texts without words are all kept, but are still deduplicated on id and text.
    """
    representatives = (
        _assign_components(docs, join).filter("is_leader").select(*DOCUMENT_KEY)
    )
    unique_rows = docs.select(struct("*").alias("row"), *document_key()).dropDuplicates(
        DOCUMENT_KEY
    )
    return unwrap_struct(
        unique_rows.join(representatives, DOCUMENT_KEY, "left_semi"), "row"
    )


@stores_result
def similar_pairs(docs: DataFrame, join: JaccardJoin = JaccardJoin()) -> DataFrame:
    """Return pairs as ``doc_id``, a greater ``other_id``, ``n_shared`` shingles and ``similarity``.

    Documents with identical sets are represented by their smallest id, and each is paired only with
    that representative, at a similarity of 1. Every similar pair of distinct sets is listed once,
    under their representatives. Near-duplicates can therefore produce many rows, which
    ``find_similarity_components`` avoids.

    Rows with a null id or no words are excluded, and duplicate rows count once. Different texts
    with the same id are matched to other ids independently. Other columns are ignored.
    """
    members, sets = _build_members_and_sets(docs.filter("doc_id IS NOT NULL"), join)
    members = members.filter("size > 0").select("doc_id", "digest", "size").distinct()
    representatives = stored(
        members.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    )
    identical_pairs = null_safe_join(members, representatives, ["digest"]).selectExpr(
        "first_id AS doc_id",
        "doc_id AS other_id",
        "size AS n_shared",
        "1D AS similarity",
    )

    prefixes = stored(_build_adaptive_prefixes(sets, join)).withColumn(
        "label", col("node")
    )
    candidates = _candidates(
        prefixes,
        stored(_summarise_posting_lists(_build_prefix_index(prefixes, join))),
        join,
    )
    node_lookup = stored(
        sets.join(representatives, "digest").select("node", "first_id", "size")
    )
    links = null_safe_join(
        _verify_pairs(stored(candidates), sets, join), node_lookup, ["node"]
    )
    links = null_safe_join(
        links, node_lookup.toDF("other", "second_id", "other_size"), ["other"]
    ).selectExpr(
        "least(first_id, second_id) AS doc_id",
        "greatest(first_id, second_id) AS other_id",
        "n_shared",
        "n_shared / (size + other_size - n_shared) AS similarity",
    )
    return identical_pairs.unionByName(links).filter("doc_id < other_id")


def _build_members_and_sets(
    docs: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return each row with its set's ``digest``, and the full distinct sets that pass the prefilter."""
    texts = docs.select(
        col("doc_id").cast("long"), *document_key(), to_utf8_bytes("text").alias("text")
    )
    members = stored(
        _shingle_texts(texts, join, sieve_only=True).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    return members, stored(
        _rebuild_full_sets(_prefilter_sets(members, join), texts, join)
    )


@stores_result
def _assign_components(docs: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each row's key, set size, component, and whether it represents that component."""
    members, sets = _build_members_and_sets(docs, join)
    labels = _label_sets(sets, join)

    digest_labels = (
        sets.select("node", "digest").join(labels, "node").select("digest", "label")
    )
    # Group unlinked rows by set digest, and rows without words by document key.
    fallback_label_sql = (
        f"IF(size > 0, hex(digest), concat_ws(' ', {', '.join(DOCUMENT_KEY)}))"
    )
    labelled = stored(
        null_safe_join(
            members.drop("shingles", "node"), digest_labels, ["digest"]
        ).selectExpr(
            "doc_id",
            "size",
            *DOCUMENT_KEY,
            f"coalesce(string(label), {fallback_label_sql}) AS class",
        )
    )
    components = labelled.groupBy("class").agg(
        F.min("doc_id").alias("component_id"),
        F.count("*").alias("component_size"),
        F.min(struct(*DOCUMENT_KEY)).alias("leader"),
    )
    is_leader = struct(*DOCUMENT_KEY) == col("leader")
    assignments = null_safe_join(labelled, components, ["class"])
    return assignments.withColumn("is_leader", is_leader).drop("class", "leader")


def _shingle_texts(
    texts: DataFrame, join: JaccardJoin, sieve_only: bool = False
) -> DataFrame:
    """Replace ``text`` with its set's ``size``, ``digest`` and ``shingles`` in hash order."""
    passthrough_fields = [
        f"{name} {dtype}" for name, dtype in texts.dtypes if name != "text"
    ]
    schema = ", ".join(
        [*passthrough_fields, "size long", "digest binary", "shingles array<long>"]
    )
    return map_by_bytes(
        texts, "text", partial(_shingle_batch, join=join, sieve_only=sieve_only), schema
    )


def _shingle_batch(
    batch: pa.RecordBatch, join: JaccardJoin, sieve_only: bool
) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_hashes(batch["text"], join.shingle_words)
    sizes = np.diff(offsets)
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]
    if sieve_only:
        max_unmatched = sizes - _ceil_fraction(join.share, sizes)
        prefix_lengths = np.minimum(
            sizes, max_unmatched + sizes // _PREFILTER_DIVISOR + 1
        )
        shingles = shingles[
            np.repeat(offsets[:-1], prefix_lengths)
            + arrays.positions_in_row(prefix_lengths)
        ]
        offsets = arrays.lengths_to_offsets(prefix_lengths)
    return (
        batch.drop_columns("text")
        .append_column("size", pa.array(sizes))
        .append_column("digest", pa.array(digests, pa.binary()))
        .append_column("shingles", arrays.to_list_array(shingles, offsets))
    )


def _prefilter_sets(members: DataFrame, join: JaccardJoin) -> DataFrame:
    """Keep one member per distinct set whose extended hash-order prefix has enough corpus matches."""
    nodes = (
        members.filter("size > 0").groupBy("digest").agg(F.min("node").alias("node"))
    )
    distinct_sets = members.join(nodes.select("node"), "node")
    postings = distinct_sets.select("node", explode("shingles").alias("shingle"))
    unmatched_counts = (
        postings.groupBy("shingle")
        .agg(F.min("node").alias("node"), F.count("*").alias("sets"))
        .filter("sets = 1")
        .groupBy("node")
        .agg(F.count("*").alias("unmatched"))
    )
    min_overlap = join.smallest_partner("size")
    required_matches = (
        f"least({min_overlap}, {min_overlap} DIV {_PREFILTER_DIVISOR} + 1)"
    )
    return (
        distinct_sets.selectExpr(
            "node", *DOCUMENT_KEY, f"size(shingles) - {required_matches} AS allowed"
        )
        .join(unmatched_counts, "node", "left")
        .filter("coalesce(unmatched, 0) <= allowed")
        .select("node", *DOCUMENT_KEY)
    )


def _rebuild_full_sets(
    nodes: DataFrame, texts: DataFrame, join: JaccardJoin
) -> DataFrame:
    """Recompute the nodes' full shingle sets from their texts, which are cheaper to shuffle."""
    unique_texts = texts.drop("doc_id").dropDuplicates(DOCUMENT_KEY)
    return _shingle_texts(
        unique_texts.join(stored(nodes), DOCUMENT_KEY).select("node", "text"), join
    )


def _label_sets(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return a component ``label`` for every linked ``node``. Unlinked nodes may be omitted."""
    prefixes, lists = _build_initial_clusters(
        stored(_build_adaptive_prefixes(sets, join)), sets, join
    )
    labels = prefixes.select("node", "label")
    candidates = stored(_candidates(prefixes, lists, join))
    if not candidates.isEmpty():
        top_candidates = _select_top_candidates(candidates)
        labels = _merge_components(labels, _verify_pairs(top_candidates, sets, join))
        unverified = candidates.join(top_candidates, ["node", "other"], "left_anti")
        candidates = stored(_filter_cross_component_pairs(unverified, labels))
    return (
        labels
        if candidates.isEmpty()
        else _merge_components(labels, _verify_pairs(candidates, sets, join))
    )


def _build_initial_clusters(
    prefixes: DataFrame, sets: DataFrame, join: JaccardJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the prefixes with initial component labels, and their posting list summaries.

    A centre may be unrepresentative of its group, such as a truncated copy. Other centres are
    therefore tried while the number of cross-component pairs is high and keeps falling.
    """
    prefixes = prefixes.withColumn("label", col("node"))
    prev_n_pairs = math.inf
    stalled_attempts = 0
    for attempt in itertools.count():
        prefixes = _merge_components(
            prefixes, _verify_pairs(_central_partners(prefixes, attempt), sets, join)
        )
        lists = stored(_summarise_posting_lists(_build_prefix_index(prefixes, join)))
        totals = lists.selectExpr("sum(double(members) * outsiders)", "sum(members)")
        n_pairs, n_postings = totals.first()
        if not n_pairs or n_pairs <= _PAIRS_PER_POSTING * n_postings:
            break
        stalled_attempts = stalled_attempts + (n_pairs > prev_n_pairs / 2)
        prev_n_pairs = n_pairs
        if stalled_attempts == _MAX_SETBACKS:
            break
    return prefixes, lists


def _build_posting_lists(postings: DataFrame) -> DataFrame:
    """Collapse shingles shared by the same sets into one ``shingle``, with their count as ``weight``.

    Overlapping shingles nearly always co-occur, so there are far fewer posting lists than shingles.
    """
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(
            expr("count(*) - 1 AS others"),
            expr("sum(size) DIV count(*) AS mean_size"),
            expr("min(node) AS first_member"),
            expr("bit_xor(xxhash64(node)) AS members"),
        )
        .filter("others > 0")
    )
    by_membership = shared_shingles.groupBy(
        "others", "mean_size", "first_member", "members"
    )
    lists = by_membership.agg(
        F.min("shingle").alias("shingle"), F.count("*").alias("weight")
    )
    return lists.select(*_POSTING_LIST_FIELDS)


def _build_adaptive_prefixes(sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return each set's rarest posting lists as its ``prefix``, and the ``matches`` it requires."""
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    lists_by_frequency = sort_array(collect_list(struct(*_POSTING_LIST_FIELDS)))
    sets_with_lists = (
        null_safe_join(
            postings, stored(_build_posting_lists(postings)), ["shingle"], "inner"
        )
        .groupBy("node", "size")
        .agg(lists_by_frequency.alias("lists"), F.sum("weight").alias("shared"))
        .filter(f"shared >= {join.smallest_partner('size')}")
    )
    entry_type = "struct<shingle long, weight long, left long>"
    schema = f"node long, size long, matches long, prefix array<{entry_type}>"
    ship_package(sets.sparkSession)
    return sets_with_lists.mapInArrow(
        lambda batches: (_choose_prefixes(b, join) for b in batches), schema
    )


def _choose_prefixes(batch: pa.RecordBatch, join: JaccardJoin) -> pa.RecordBatch:
    """Choose the ``m`` that minimises each set's estimated scan and verification cost.

    A posting list is assumed to be scanned once it falls within the prefix needed for a set of its
    mean size. Its members then score one match per shingle in that prefix, and a candidate needs
    ``m`` matches. Shingles unique to a set sort before all posting lists, so ``left`` counts the
    shingles from a list to the end of the set.
    """
    lists = batch["lists"].flatten()
    sizes = batch["size"].to_numpy()
    n_others, shingle, weight, mean_size = (
        lists.field(name).to_numpy() for name in _POSTING_LIST_FIELDS
    )
    list_counts = batch["lists"].value_lengths().to_numpy()
    set_indices = arrays.parent_indices(list_counts)
    offsets = arrays.lengths_to_offsets(list_counts)
    weight_offsets = arrays.lengths_to_offsets(weight)
    remaining = weight_offsets[offsets[1:]][set_indices] - weight_offsets[:-1]

    min_overlap = _ceil_fraction(join.share, sizes)
    other_sizes = np.clip(mean_size, min_overlap[set_indices], sizes[set_indices])
    required_overlap = _ceil_fraction(
        join.share / (1 + join.share), sizes[set_indices] + other_sizes
    )
    costs, n_candidates = [], np.inf
    for matches in range(1, join.max_matches + 1):
        prefix_matches = np.clip(
            remaining + matches - required_overlap, 0, np.minimum(weight, matches)
        )
        scan_cost = np.bincount(
            set_indices, n_others * (prefix_matches > 0), len(batch)
        )
        total_matches = np.bincount(set_indices, n_others * prefix_matches, len(batch))
        n_candidates = np.minimum(n_candidates, total_matches / matches)
        cost = scan_cost + join.verify_cost * sizes * n_candidates
        costs.append(np.where(matches <= min_overlap, cost, np.inf))

    required_matches = join.max_matches - np.argmin(costs[::-1], axis=0)
    in_prefix = remaining > (min_overlap - required_matches)[set_indices]
    fields = {
        "shingle": shingle[in_prefix],
        "weight": weight[in_prefix],
        "left": remaining[in_prefix],
    }
    prefix = pa.StructArray.from_arrays(fields.values(), list(fields))
    return (
        batch.select(["node", "size"])
        .append_column("matches", pa.array(required_matches))
        .append_column(
            "prefix",
            arrays.to_list_array(prefix, arrays.lengths_to_offsets(in_prefix)[offsets]),
        )
    )


def _explode_postings(prefixes: DataFrame) -> DataFrame:
    """Explode each set's prefix into one row per posting list."""
    return prefixes.select("*", inline("prefix")).drop("prefix")


def _build_prefix_index(prefixes: DataFrame, join: JaccardJoin) -> DataFrame:
    """Index each set as the smaller of a pair, which requires more overlap and so fewer postings."""
    return _explode_postings(prefixes).filter(
        f"left + matches > {join.overlap('size', 'size')}"
    )


def _summarise_posting_lists(index: DataFrame) -> DataFrame:
    """Compute statistics for each posting list.

    ``largest`` is the label of its largest component, ``outsiders`` the number of ``members`` in
    other components, and ``smallest`` its minimum set size.
    """
    return (
        index.groupBy("shingle", "label")
        .agg(F.count("*").alias("members"), F.min("size").alias("smallest"))
        .groupBy("shingle")
        .agg(
            max_by("label", "members").alias("largest"),
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("smallest").alias("smallest"),
        )
    )


def _central_partners(prefixes: DataFrame, attempt: int) -> DataFrame:
    """Pair each node with one centre of its posting lists that is in a different component.

    On the first attempt, a list's centre is the member with the lowest fraction of rarer shingles.
    Later attempts choose centres pseudorandomly.
    """
    rank_sql = f"xxhash64(node, {attempt})" if attempt else "1 - left / size"
    postings = _explode_postings(prefixes)
    centres = postings.groupBy("shingle").agg(
        expr(f"min(struct({rank_sql}, node, label)) AS centre")
    )
    return (
        null_safe_join(postings, centres, ["shingle"], "inner")
        .filter("label != centre.label")
        .groupBy("node", "label")
        .agg(F.min("centre").alias("centre"))
        .selectExpr(
            "node", "label", "centre.node AS other", "centre.label AS other_label"
        )
    )


def _candidates(prefixes: DataFrame, lists: DataFrame, join: JaccardJoin) -> DataFrame:
    """Return cross-component pairs whose prefix overlap meets the smaller of their ``matches``.

    A posting list's largest component is joined only with the rest of the list, not with itself.
    """
    probes = (
        null_safe_join(_explode_postings(prefixes), lists, ["shingle"], "inner")
        .filter("outsiders > 0 OR label != largest")
        .filter(f"left + matches > {join.overlap('size', 'smallest')}")
        .withColumn("side", expr("label = largest"))
    )
    index = null_safe_join(
        _build_prefix_index(prefixes, join), lists, ["shingle"], "inner"
    ).selectExpr(
        "shingle",
        "explode(IF(label = largest, array(false), array(false, true))) AS side",
        "node AS other",
        *(f"{name} AS other_{name}" for name in ("label", "size", "left", "matches")),
    )
    required_overlap = join.overlap("size", "other_size")
    prefix_matches = (
        f"least(weight, least(left, other_left) + matches - {required_overlap})"
    )
    return (
        probes.join(index, ["shingle", "side"])
        .filter("label != other_label")
        .filter("other_size < size OR other_size = size AND other < node")
        .filter(f"other_size >= {join.smallest_partner('size')}")
        .withColumn("matches", least("matches", "other_matches"))
        .filter(f"{prefix_matches} > 0")
        .groupBy("node", "other", "label", "other_label", "matches")
        .agg(expr(f"sum({prefix_matches}) AS matched"))
        .filter("matched >= matches")
        .drop("matches")
    )


def _select_top_candidates(candidates: DataFrame) -> DataFrame:
    """Select the candidate with the most matches for each pair of components.

    Verifying it first may make it unnecessary to verify the others.
    """
    best = F.max(struct("matched", "node", "other")).alias("best")
    return (
        candidates.groupBy("label", "other_label")
        .agg(best)
        .select("*", "best.*")
        .drop("best")
    )


def _filter_cross_component_pairs(
    candidates: DataFrame, labels: DataFrame
) -> DataFrame:
    """Relabel the candidates and drop pairs that are now in the same component."""
    pairs = null_safe_join(candidates.drop("label", "other_label"), labels, ["node"])
    other_labels = labels.selectExpr("node AS other", "label AS other_label")
    return null_safe_join(pairs, other_labels, ["other"]).filter("label != other_label")


def _verify_pairs(pairs: DataFrame, sets: DataFrame, join: JaccardJoin) -> DataFrame:
    """Keep the (``node``, ``other``) pairs whose full sets meet the threshold, adding ``n_shared``."""
    node_sets = sets.selectExpr("node", "shingles AS own")
    other_sets = sets.selectExpr("node AS other", "shingles AS theirs")
    joined = null_safe_join(
        null_safe_join(pairs, node_sets, ["node"], "inner"),
        other_sets,
        ["other"],
        "inner",
    )
    required_overlap = join.overlap("bigint(size(own))", "size(theirs)")
    with_overlap = joined.withColumn(
        "n_shared", F.size(array_intersect("own", "theirs"))
    )
    return with_overlap.filter(f"n_shared >= {required_overlap}").select(
        *pairs.columns, "n_shared"
    )


def _merge_components(labelled: DataFrame, links: DataFrame) -> DataFrame:
    """Relabel the rows so that components connected by ``links`` share one label."""
    roots = find_connected_components(
        stored(links.select("label", "other_label"))
    ).toDF("label", "root")
    with_roots = null_safe_join(labelled, roots, ["label"])
    return stored(
        with_roots.withColumn("label", coalesce("root", "label")).drop("root")
    )
