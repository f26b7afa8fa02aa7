"""Detect rings of addresses that repeatedly buy the same product in the same second.

An *event* (column ``moment``) is a product and timestamp, and two buyers (column ``visitor``) are
linked if they share enough events. Buyers are paired directly only at *cold* events, which have a
bounded number of buyers. At *hot* events, such as a flash sale, buyers with identical sets of hot
events are collapsed into one *group* (column ``party``), and their link counts are derived from
group sizes without enumerating the pairs. The result is exact.

Both kinds of link become weighted edges. An edge puts buyer ``a`` in the same ring as buyer ``b``,
and its ``links`` column holds the number of a's links that it represents.
"""

from math import prod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.graphs import symmetrize_edges, connected_components
from tillworks.operators.joins import Lookup
from tillworks.operators.purchases import filter_with_buyer_and_time
from tillworks.operators.ranking import top_per_group
from tillworks.workspace import materialize

_VISITORS_PER_BLOCK = 250
# A single task enumerates a group's combinations. Above this limit, use prefix filtering regardless of cost.
_MAX_COMBINATIONS = 1_000_000


def address_rings(
    purchases: DataFrame, min_shared_events: int = 3, hot_threshold: int = 16
) -> DataFrame:
    """Return each linked buyer with its ring ID (the smallest address), ring size and direct link count.

    An event with more than ``hot_threshold`` buyers is hot. This affects the query plan, not the result.
    """
    visits, max_visitors = _shared_visits(purchases)
    frequent_visitors = (
        visits.groupBy("visitor").count().filter(F.col("count") >= min_shared_events)
    )
    visits = Lookup.of(frequent_visitors, matches="count").join_to(
        visits, ["visitor"], "semi"
    )
    is_hot = F.col("visitors") > hot_threshold
    cold_visits = visits.filter(~is_hot)
    cold_pairs = (
        _meetings(cold_visits, cold_visits)
        .filter(F.col("host.visitor") < F.col("guest.visitor"))
        .groupBy(F.col("host.visitor").alias("a"), F.col("guest.visitor").alias("b"))
        .agg(F.count("*").alias("quiet_moments"))
    )
    if max_visitors > hot_threshold:
        edges = _VisitorGroups(visits.filter(is_hot), min_shared_events).ties(
            cold_pairs
        )
    else:
        edges = _pairs_to_weighted_edges(
            cold_pairs.filter(F.col("quiet_moments") >= min_shared_events)
        )
    edges = materialize(edges)

    members = connected_components(edges).toDF("ip_address", "ring_id")
    sizes = Lookup.of(
        members.groupBy("ring_id").agg(F.count("*").alias("ring_size")),
        matches="ring_size",
    )
    link_counts = edges.groupBy(F.col("a").alias("ip_address")).agg(
        F.sum("links").alias("link_count")
    )
    return sizes.join_to(members, ["ring_id"]).join(link_counts, "ip_address")


def _shared_visits(purchases: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct visits to events with multiple buyers, and the maximum buyer count of any event."""
    event_keys = ["product_name", "purchase_seconds"]
    valid_purchases = filter_with_buyer_and_time(
        purchases.filter(F.col("product_name").isNotNull())
    )
    visits = valid_purchases.select(F.col("ip_address").alias("visitor"), *event_keys)
    events = Lookup.of(
        visits.distinct()
        .groupBy(*event_keys)
        .agg(F.count("*").alias("visitors"))
        .filter(F.col("visitors") > 1)
        .withColumn("moment", F.monotonically_increasing_id()),
        matches="visitors",
        most=F.max("visitors"),
    )
    # The join drops most visits (single-buyer events), so deduplicate first only if it needs a shuffle.
    shared = events.join_to(
        visits if events.fits_in_memory else visits.distinct(), event_keys
    )
    return (
        materialize(shared.select("visitor", "moment", "visitors").distinct()),
        events.measures["most"] or 0,
    )


def _task_count(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _meetings(left_visits: DataFrame, right_visits: DataFrame) -> DataFrame:
    """Pair visits to the same event, as the structs ``host`` (left) and ``guest`` (right).

    The join key is salted to split large events. The partition count is fixed because adaptive query
    execution would size partitions by the join's input, which is far smaller than its output.
    """
    num_partitions = _task_count(left_visits)
    num_salts = F.ceil(F.col("visitors") / _VISITORS_PER_BLOCK)
    join_keys = ["moment", "tile"]
    salt = F.pmod(F.xxhash64("visitor"), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    left = left_visits.select("moment", F.struct("*").alias("host"), salt.alias("tile"))
    right = right_visits.select(
        "moment", F.struct("*").alias("guest"), all_salts.alias("tile")
    )
    return left.repartition(num_partitions, *join_keys).join(
        right.repartition(num_partitions, *join_keys), join_keys
    )


def _links_by_combination(visits: DataFrame, min_shared_events: int) -> DataFrame:
    """Return pairs ``a``, ``b`` sharing a combination of ``min_shared_events`` events, generating no other pairs."""
    combos = materialize(
        visits.groupBy("visitor").agg(
            F.sort_array(F.collect_list("moment")).alias("later")
        )
    )
    combos = combos.repartition(_task_count(visits), "visitor")
    combo_cols = [f"moment_{i}" for i in range(min_shared_events)]
    for name in combo_cols:
        combos = combos.select("*", F.posexplode("later").alias("place", name))
        combos = combos.withColumn(
            "later", F.slice("later", F.col("place") + 2, F.size("later"))
        ).drop("place")
    shared_combos = Lookup.of(
        combos.groupBy(*combo_cols)
        .agg(F.count("*").alias("visitors"))
        .filter(F.col("visitors") > 1)
        .withColumn("moment", F.monotonically_increasing_id()),
        matches="visitors",
    )
    matched = materialize(
        shared_combos.join_to(combos, combo_cols).select(
            "visitor", "moment", "visitors"
        )
    )
    pairs = _meetings(matched, matched).select(
        F.col("host.visitor").alias("a"), F.col("guest.visitor").alias("b")
    )
    return pairs.filter(F.col("a") < F.col("b")).distinct()


def _links_by_prefix_filter(visits: DataFrame, min_shared_events: int) -> DataFrame:
    """Use prefix filtering to find the links ``a``, ``b`` of visitors with a non-null ``aside``.

    ``aside`` is the suffix: a visitor's ``min_shared_events - 1`` largest events. Every linked pair must
    share an event outside it, so suffix events generate no candidate pairs and are only used to verify them.
    """
    suffix = F.col("aside")
    left_id = F.col("host.visitor")
    right_id = F.col("guest.visitor")
    candidates = (
        _meetings(visits.filter(~F.array_contains(suffix, F.col("moment"))), visits)
        .filter((left_id < right_id) | F.col("guest.aside").isNull())
        .groupBy(left_id.alias("a"), right_id.alias("b"), "host.aside")
        .count()
    )
    right_visits = visits.select(
        F.col("visitor").alias("b"), "moment", F.lit(True).alias("attended")
    )
    return (
        candidates.withColumn("moment", F.explode_outer(suffix))
        .join(right_visits, ["b", "moment"], "left")
        .groupBy("a", "b")
        .agg((F.max("count") + F.count("attended")).alias("shared"))
        .filter(F.col("shared") >= min_shared_events)
        .select("a", "b")
    )


def _pairs_to_weighted_edges(pairs: DataFrame) -> DataFrame:
    return symmetrize_edges(pairs).withColumn("links", F.lit(1).cast("bigint"))


class _VisitorGroups:
    """Buyers at hot events, grouped by their exact set of hot events."""

    def __init__(self, hot_visits: DataFrame, min_shared_events: int):
        self._least = min_shared_events
        # Identify each event set by a 128-bit fingerprint to avoid collecting it into an array.
        hashes = [
            F.bit_xor(F.xxhash64("moment", F.lit(seed))).alias(f"half_{seed}")
            for seed in (0, 1)
        ]
        fingerprints = materialize(
            hot_visits.groupBy("visitor").agg(F.count("*").alias("moments"), *hashes)
        )
        keys = fingerprints.columns[1:]
        groups = fingerprints.groupBy(*keys).agg(
            F.min("visitor").alias("leader"), F.count("*").alias("size")
        )
        self._parties = Lookup.of(
            groups.withColumn("party", F.monotonically_increasing_id()), matches="size"
        )
        members = self._parties.join_to(fingerprints, keys).select(
            "visitor", "party", "moments", "leader", "size"
        )
        self._members = Lookup.of(members, matches="moments")
        self._visits = materialize(
            self._members.join_to(hot_visits, ["visitor"])
            .filter(F.col("visitor") == F.col("leader"))
            .select(F.col("party").alias("visitor"), "moment", "moments")
        )

    def ties(self, cold_pairs: DataFrame) -> DataFrame:
        """Return weighted edges for all links, whether they depend on cold events or on hot events alone."""
        links = self._parties.join_to(
            symmetrize_edges(materialize(self._linked_parties())).toDF("a", "party"),
            ["party"],
        )
        inter_group_counts = Lookup.of(
            links.groupBy(F.col("a").alias("party")).agg(F.sum("size").alias("outside"))
        )
        intra_group_count = F.when(
            F.col("moments") >= self._least, F.col("size") - 1
        ).otherwise(0)
        member_edges = (
            inter_group_counts.join_to(self._members.rows, ["party"], "left")
            .select(
                "visitor",
                "leader",
                (intra_group_count + F.coalesce("outside", F.lit(0))).alias("links"),
            )
            .filter(F.col("links") > 0)
        )
        neighbor_leaders = links.select(
            F.col("a").alias("party"), F.col("leader").alias("other_leader")
        )
        leader_edges = self._parties.join_to(neighbor_leaders, ["party"]).select(
            "leader", "other_leader", F.lit(0)
        )
        leader_edges = leader_edges.filter(F.col("leader") < F.col("other_leader"))
        return (
            _pairs_to_weighted_edges(self._linked_by_quiet(cold_pairs))
            .union(member_edges)
            .union(leader_edges)
        )

    def _linked_parties(self) -> DataFrame:
        """Return the group pairs ``a``, ``b`` that share enough hot events.

        Each group uses the cheaper of two strategies. A *light* group enumerates its combinations of the
        minimum number of events, at a cost independent of event size. A *heavy* group has too many events
        for that, so it uses prefix filtering to join with the other groups at its events.
        """
        frequent = self._visits.filter(F.col("moments") >= self._least).drop("moments")
        event_sizes = Lookup.of(
            frequent.groupBy("moment").agg(F.count("*").alias("visitors")),
            matches="visitors",
        )
        visits = event_sizes.join_to(frequent, ["moment"])
        largest_events = top_per_group(
            visits, ["visitor"], [F.desc("visitors"), "moment"], self._least - 1
        )
        suffixes = largest_events.groupBy("visitor").agg(
            F.collect_list("moment").alias("aside"), F.sum("visitors").alias("spared")
        )
        num_combos = prod((F.col("moments") - i) / (i + 1) for i in range(self._least))
        heavy = Lookup.of(
            visits.groupBy("visitor")
            .agg(F.count("*").alias("moments"), F.sum("visitors").alias("met"))
            .join(suffixes, "visitor", "left")
            .filter(
                num_combos
                > F.least(
                    F.col("met") - F.coalesce("spared", F.lit(0)),
                    F.lit(_MAX_COMBINATIONS),
                )
            )
            .select(
                "visitor", "moments", F.coalesce("aside", F.array()).alias("aside")
            ),
            matches="moments",
        )
        visits = heavy.join_to(visits, ["visitor"], "left").drop("moments")
        light_links = _links_by_combination(
            visits.filter(F.col("aside").isNull()), self._least
        )
        return (
            light_links.union(_links_by_prefix_filter(visits, self._least))
            if heavy.size_bytes
            else light_links
        )

    def _linked_by_quiet(self, cold_pairs: DataFrame) -> DataFrame:
        """Return the buyer pairs that reach the shared-event threshold only when cold events are included."""
        pairs = cold_pairs
        for side in ("a", "b"):
            with_group = self._members.join_to(
                pairs.withColumn("visitor", F.col(side)), ["visitor"], "left"
            )
            pairs = with_group.select(
                *pairs.columns, F.struct("moments", "party").alias(f"party_{side}")
            )
        # Intersect from the group with fewer events to avoid fanning out over all of a gateway's events.
        smaller = F.least("party_a", "party_b")["party"]
        larger = F.greatest("party_a", "party_b")["party"]
        pairs = materialize(
            pairs.select(
                *cold_pairs.columns, smaller.alias("fewer"), larger.alias("more")
            )
        )
        shared_counts = Lookup.of(
            materialize(pairs.select("fewer", "more").dropna().distinct())
            .join(self._visits.withColumnRenamed("visitor", "fewer"), "fewer")
            .join(
                self._visits.withColumnRenamed("visitor", "more"),
                ["more", "moment"],
                "semi",
            )
            .groupBy("fewer", "more")
            .agg(F.count("*").alias("crowded_moments"))
        )
        hot_count = F.coalesce("crowded_moments", F.lit(0))
        needs_cold_events = (hot_count < self._least) & (
            hot_count + F.col("quiet_moments") >= self._least
        )
        return shared_counts.join_to(pairs, ["fewer", "more"], "left").filter(
            needs_cold_events
        )
