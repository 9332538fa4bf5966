"""Near-duplicate clustering using an exact Jaccard similarity self-join on word shingles.

This implements the grouped prefix join of Bouros, Ge and Mamoulis (2012). Documents with the same
set size and prefix form a group. Prefix, length and positional filters are applied to the groups,
and the remaining group pairs are expanded into member pairs and verified.

The output is a set of connected components, so pairs that are already connected skip verification.
Members are first compared with their group's leader, and groups with a single pivot, which connects
a large cluster of near duplicates with a linear number of comparisons. Every candidate pair that
is still unconnected is then verified, so the components are exact.
"""

import logging
import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.llm.components import connected_components, relabel
from fuelmart.llm.exchange import prepare_lookup_table, materialize, materialize_narrow
from fuelmart.llm.shingle_sets import build_ordered_shingle_sets

log = logging.getLogger(__name__)

# Pivot rounds continue while each halves the unresolved pairs and more than this remain per posting.
OPEN_PAIRS_PER_POSTING = 32


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    max_group: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Returns one row per `doc_id` with `n_shingles` and `component_id`, the smallest ID in its
    component.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. Two documents match if the Jaccard
    similarity of their sets of `shingle_words`-word shingles is at least `threshold`. A shorter
    text forms a single shingle, and a text that is null or has no words matches nothing. Rows with
    the same ID are treated as one document with the union of their shingles; rows with a null ID
    are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    sets = build_ordered_shingle_sets(docs, shingle_words, exact_threshold, max_group)
    grouped_join = _GroupedJoin.of(sets.filter("n_prefix > 0"), exact_threshold)
    set_labels = relabel(
        grouped_join.members, "node", grouped_join.components(), "component"
    )
    set_labels = prepare_lookup_table(
        set_labels.select("set_key", "component"), "set-components"
    )
    clustered = grouped_join.sets.join(set_labels, "set_key").select(
        "doc_id", "size", "component"
    )
    singletons = sets.filter("n_prefix = 0").select("doc_id", "size", "doc_id")
    return clustered.union(singletons).toDF("doc_id", "n_shingles", "component_id")


def drop_near_duplicates(docs: DataFrame, components: DataFrame) -> DataFrame:
    """Keep rows whose ID is null or the smallest in their component, preserving all columns."""
    duplicate_ids = components.filter("doc_id != component_id").select("doc_id")
    duplicate_ids = prepare_lookup_table(duplicate_ids, "near-duplicates")
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


@dataclass(frozen=True)
class _GroupedJoin:
    """Intermediate tables for the grouped prefix join.

    A node is a distinct shingle set, identified by its smallest `doc_id`. `members` maps each
    `node` to its `set_key` and `group`; a group is identified by its smallest node, the leader.

    `postings` is an inverted index with one row per `token` in a `group`'s prefix. Each row has
    the group's set `size` and its `reach`: the largest set size that can still meet the threshold
    if this is the first token the two sets share.
    """

    sets: DataFrame
    members: DataFrame
    postings: DataFrame
    threshold: Fraction

    @classmethod
    def of(cls, sets: DataFrame, threshold: Fraction) -> "_GroupedJoin":
        """Group the shingle sets and build an inverted index of the group prefixes."""
        groups = sets.groupBy("group_key").agg(F.min("doc_id").alias("group"))
        groups = prepare_lookup_table(groups, "prefix-groups")
        grouped = sets.join(groups, "group_key")
        members = grouped.groupBy("group", "set_key").agg(F.min("doc_id").alias("node"))
        members = materialize_narrow(members, "members")

        prefix = F.posexplode(F.slice("shared", 1, F.col("n_prefix"))).alias(
            "position", "token"
        )
        leaders = grouped.filter("doc_id = group")
        tokens = leaders.select(
            "group", "size", F.size("shared").alias("n_shared"), prefix
        )
        # Sets of sizes x and y meet threshold t if their overlap is at least t / (1 + t) * (x + y).
        max_overlap = (F.col("n_shared") - F.col("position")).cast("long")
        scaled_overlap = max_overlap * (threshold.numerator + threshold.denominator)
        max_match_size = F.floor(scaled_overlap / threshold.numerator) - F.col("size")
        postings = tokens.select(
            "token", "group", "size", max_match_size.alias("reach")
        )
        return cls(sets, members, materialize(postings, "postings"), threshold)

    def components(self) -> DataFrame:
        """Return the `component` of each `node` that has at least one match."""
        leader_pairs = self.members.select("group", "node").filter("group != node")
        edges = self._verify(
            leader_pairs.union(_pair_with_likely_originals(self.postings))
        )
        prev_n_pairs = math.inf
        for iteration in count():
            labels = prepare_lookup_table(connected_components(edges), "components")
            members = relabel(self.members, "node", labels, "component")
            postings, n_postings, n_pairs = self._open_postings(members)
            if not n_pairs:
                return labels
            postings = materialize_narrow(postings, "open-postings")
            log.info("%d postings still make up to %d pairs", n_postings, n_pairs)
            if not OPEN_PAIRS_PER_POSTING * n_postings < n_pairs < prev_n_pairs / 2:
                break
            edges = edges.union(
                self._verify(_pair_with_random_pivots(postings, iteration))
            )
            prev_n_pairs = n_pairs
        remaining_edges = self._verify(
            _expand_group_pairs(_find_candidate_group_pairs(postings), members)
        )
        return connected_components(edges.union(remaining_edges))

    def _open_postings(self, members: DataFrame) -> tuple[DataFrame, int, int]:
        """Return the postings of tokens that could still merge two components.

        Each posting appears once per component in its group. `major` flags the rows of the
        component with the most postings for that token. Also returns the number of postings and
        an upper bound on the number of candidate pairs they generate.
        """
        subgroups = members.groupBy("group", "component").agg(
            F.min("node").alias("node")
        )
        postings = self.postings.join(
            prepare_lookup_table(subgroups, "group-parts"), "group"
        )
        component_counts = postings.groupBy("token", "component").agg(
            F.count("*").alias("n"),
            F.count_if(_in_indexing_prefix()).alias("n_smaller"),
        )
        token_counts = component_counts.groupBy("token").agg(
            F.sum("n").alias("n"),
            F.sum("n_smaller").alias("n_smaller"),
            F.max(F.struct("n", "n_smaller", "component")).alias("top"),
        )
        max_pairs_expr = (
            "double(n_smaller) * n - double(top.n_smaller) * top.n as pairs"
        )
        tokens = token_counts.selectExpr(
            "token", "n", max_pairs_expr, "top.component as top"
        )
        tokens = prepare_lookup_table(tokens.filter("pairs > 0"), "open-tokens")
        n_postings, n_pairs = tokens.agg(F.sum("n"), F.sum("pairs")).first()
        is_major = (F.col("component") == F.col("top")).alias("major")
        return (
            postings.join(tokens, "token").select(*postings.columns, is_major),
            n_postings,
            n_pairs,
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Materialize and return the node pairs (`a`, `b`) that meet the Jaccard threshold."""
        pairs = prepare_lookup_table(pairs.toDF("a", "b").distinct(), "candidates")
        left = self.sets.select("doc_id", "size", "shared").toDF(
            "a", "size_a", "shared_a"
        )
        right = left.toDF("b", "size_b", "shared_b")
        joined = left.join(pairs, "a").join(right, "b")
        overlap = F.size(F.array_intersect("shared_a", "shared_b")).cast("long")
        numerator, denominator = self.threshold.as_integer_ratio()
        is_match = (
            overlap * (numerator + denominator) >= F.expr("size_a + size_b") * numerator
        )
        return materialize_narrow(joined.filter(is_match).select("a", "b"), "links")


def _in_indexing_prefix() -> Column:
    """Check whether a posting is in the indexing prefix, where a pair's smaller set must match."""
    return F.col("reach") >= F.col("size")


def _is_candidate_pair(left: str, right: str) -> Column:
    """Check that two postings pass the length and positional filters and differ in component."""
    return F.expr(
        f"{left}.size <= {right}.reach and {right}.size <= {left}.reach"
        f" and {left}.component != {right}.component"
    )


def _pair_with_pivots(postings: DataFrame, priority: Column) -> DataFrame:
    """Join each posting (`own`) to its token's highest-priority `pivot`, keeping candidate pairs."""
    posting = F.struct(priority.alias("merit"), "node", "component", "size", "reach")
    pivots = postings.groupBy("token").agg(
        F.max(F.when(_in_indexing_prefix(), posting)).alias("pivot"),
        F.count("*").alias("n"),
    )
    pivots = prepare_lookup_table(
        pivots.filter("n > 1 and pivot is not null"), "pivots"
    )
    pairs = postings.withColumn("own", posting).join(pivots, "token")
    return pairs.filter(_is_candidate_pair("own", "pivot"))


def _pair_with_likely_originals(postings: DataFrame) -> DataFrame:
    """Pair each group with its most likely original, the pivot with the fewest rare shingles."""
    leaders = postings.withColumns(
        {"node": F.col("group"), "component": F.col("group")}
    )
    pairs = _pair_with_pivots(leaders, F.col("reach") / F.col("size"))
    return (
        pairs.groupBy("node")
        .agg(F.max("pivot").alias("pivot"))
        .select("pivot.node", "node")
    )


def _pair_with_random_pivots(postings: DataFrame, seed: int) -> DataFrame:
    """Pair each posting outside its token's largest component with that token's random pivot."""
    pairs = _pair_with_pivots(postings, F.xxhash64("node", "token", F.lit(seed)))
    return pairs.filter(~F.col("major")).select("pivot.node", "node")


def _find_candidate_group_pairs(postings: DataFrame) -> DataFrame:
    """Return all pairs of (group, component) that pass the filters on a shared token.

    A token's largest component is only joined to other components, so its internal pairs are
    never generated.
    """
    posting = F.struct("group", "component", "size", "reach")
    smaller = postings.filter(_in_indexing_prefix()).select(
        "token", "major", posting.alias("one")
    )
    probe_keys = F.when(F.col("major"), F.array(F.lit(False))).otherwise(
        F.lit([False, True])
    )
    larger = postings.select(
        "token", F.explode(probe_keys).alias("major"), posting.alias("other")
    )
    is_ordered = F.expr("(one.size, one.component) < (other.size, other.component)")
    pairs = smaller.join(larger, ["token", "major"]).filter(
        is_ordered & _is_candidate_pair("one", "other")
    )
    group_pairs = pairs.select(
        "one.group", "one.component", "other.group", "other.component"
    )
    return group_pairs.toDF(
        "group_a", "component_a", "group_b", "component_b"
    ).distinct()


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into pairs of their member nodes."""
    members = prepare_lookup_table(
        members.select("group", "component", "node"), "labelled-members"
    )
    for side in "ab":
        join_keys = [f"group_{side}", f"component_{side}"]
        group_pairs = group_pairs.join(members.toDF(*join_keys, side), join_keys)
    return group_pairs.select("a", "b")
