"""An exact Jaccard self-join of word n-grams with a token-group matrix (Li, Yu and Koudas 2021).

Similar documents are partitioned into groups of bounded size, and each group's union of shingles
is stored: a sparse row of the matrix. A query's overlap with that union bounds its overlap with
every member, so only the groups where the bound reaches the threshold are opened.

The matrix leaves out what cannot change a result: all but one of equal sets, shingles that a
single set has, sets with so many of those that they can reach no other, and all but one of
*twins*, which are of one size and differ only in such shingles, as filled-in templates do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from lagwood.llm.components import connected_components
from lagwood.llm.frames import run_with_staging, pack_row, unpack_row
from lagwood.llm.shingles import count_shared_shingles, shingle_set_profile, shingles_of
from lagwood.llm.token_groups import GROUP, Group, find_edges, pack_group
from lagwood.session import get_parallelism
from lagwood.workspace import materialize

# A set weighs at least this much in its group, which bounds the number of members.
_LEAST_WEIGHT = 512
# Above this many groups of one anchor, linking them beforehand is cheaper than letting all meet.
_CROWDED_GROUPS = 32
_VERSION = ["doc_id", "text_hash"]


def jaccard_components(
    docs: DataFrame,
    *,
    n: int = 5,
    percent: int = 80,
    group_shingles: int = 1 << 18,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``n``-word shingles are at least ``percent`` alike.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the least id that links
    reach, its own included), ``n_links`` (the other documents that it links to) and ``text_hash``.
    A text of fewer than ``n`` words has one shingle; a null or blank one has none and no links.

    Copies and twins cost no more than one set. A family of otherwise different near copies is cut
    into groups of about ``group_shingles``, which meet two at a time all over the cluster. Each
    meeting is a product of bit matrices and returns a row per document, never its pairs. Without
    ``count_links`` there is no ``n_links``, and groups known to be connected need not meet: the
    components are the same, and a closely linked family costs in proportion to its size.

    Rows without an id are left out. Of rows that share an id, the one with the largest set counts;
    ``text_hash`` names it. A similarity of exactly ``percent`` links. Long texts count whole, other
    columns are ignored, and an empty table gives no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError("The similarity must be above 0 and at most 100 percent.")
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), "text"
    )

    def build() -> DataFrame:
        profiles = materialize(_build_set_profiles(texts, n))
        classes = materialize(
            profiles.where(F.col("size") > 0)
            .groupBy("signature", "size")
            .agg(
                F.min(F.struct(*_VERSION)).alias("first"), F.count("*").alias("copies")
            )
            .select("signature", "size", "first.*", "copies")
        )
        sets = materialize(_find_candidate_sets(texts, profiles, classes, n, percent))
        twins = materialize(_group_equivalent_sets(sets, percent))
        leaders = twins.where(F.col("doc_id") == F.col("leader")).select(
            "doc_id", "n_twins"
        )
        members = materialize(
            _assign_anchors(sets.join(leaders, "doc_id"), percent, group_shingles)
        )
        search = _find_all_edges if count_links else _find_spanning_edges
        links = materialize(search(members, percent, group_shingles))
        found = _propagate_to_documents(profiles, classes, twins, links)
        return found if count_links else found.drop("n_links")

    return run_with_staging(docs.sparkSession, build)


def drop_near_duplicates(
    docs: DataFrame, *, n: int = 5, percent: int = 80
) -> DataFrame:
    """Keep, of each component of :func:`jaccard_components`, one row with the least id.

    Rows without an id link to nothing and all stay.
    """
    components = jaccard_components(docs, n=n, percent=percent, count_links=False)
    firsts = components.where(F.col("doc_id") == F.col("component_id")).select(
        *_VERSION
    )
    rows = pack_row(
        docs, doc_id=F.col("doc_id").cast("bigint"), text_hash=F.xxhash64("text")
    )
    kept = unpack_row(rows.join(firsts, _VERSION, "left_semi").dropDuplicates(_VERSION))
    return kept.union(docs.where(F.col("doc_id").isNull()))


def _build_set_profiles(texts: DataFrame, n: int) -> DataFrame:
    described = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        shingle_set_profile(F.col("text"), n).alias("set"),
    )
    largest = F.max(F.struct("set.size", "set.signature", "text_hash")).alias("set")
    return described.groupBy("doc_id").agg(largest).select("doc_id", "set.*")


def _find_candidate_sets(
    texts: DataFrame, profiles: DataFrame, classes: DataFrame, n: int, percent: int
) -> DataFrame:
    """Return the distinct sets that share enough, with their shared shingles rarest first."""
    total = profiles.agg(F.sum("size")).first()[0] or 0
    shares_enough = 100 * F.col("n_shared") >= percent * F.col("size")
    hopeful = materialize(
        classes.join(count_shared_shingles(texts, n, total), "doc_id").where(
            shares_enough
        )
    )
    sets = materialize(
        texts.withColumn("text_hash", F.xxhash64("text"))
        .join(hopeful, _VERSION, "left_semi")
        .dropDuplicates(_VERSION)
        .select("doc_id", shingles_of(F.col("text"), n).alias("shingles"))
    )
    cells = sets.select("doc_id", F.explode("shingles").alias("shingle"))
    shared = materialize(cells.groupBy("shingle").count().where(F.col("count") > 1))
    return (
        cells.join(shared, "shingle")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("count", "shingle"))).alias("ranked"))
        .withColumn("n_shared", F.size("ranked").cast("bigint"))
        .join(hopeful.select("doc_id", "size", "copies"), "doc_id")
        .where(shares_enough)
    )


def _group_equivalent_sets(sets: DataFrame, percent: int) -> DataFrame:
    """Name each set's ``leader`` among its twins, count their documents, and tell if they link."""
    hashes = (
        F.xxhash64(F.lit(half), "size", "ranked.shingle").alias(half) for half in "ab"
    )
    alike = (100 + percent) * F.col("n_shared") >= 2 * percent * F.col("size")
    keyed = sets.select("doc_id", "copies", alike.alias("alike"), *hashes)
    totals = F.min("doc_id").alias("leader"), F.sum("copies").alias("n_twins")
    joined = keyed.join(materialize(keyed.groupBy("a", "b").agg(*totals)), ["a", "b"])
    return joined.select("doc_id", "leader", "n_twins", "alike")


def _assign_anchors(sets: DataFrame, percent: int, group_shingles: int) -> DataFrame:
    """Give each set the ``anchor`` and ``place`` that decide its group, and its ``probes``.

    Near copies have the same anchor: the least shingle among those of typical frequency, which
    excludes both their edits and boilerplate. Where that gathers too many sets, they are dealt into
    groups by their place, a hash that keeps together those that share a rare shingle.

    Two linked sets always meet among their rarest shingles, counting one more than each may miss.
    These are the probes, the only columns by which the matrix has to be searched.
    """
    ranked, median = F.col("ranked"), F.col("median")
    typical = F.filter(
        ranked, lambda each: each["count"].between(median / 2, median * 2)
    )
    weight = F.greatest("n_shared", F.lit(_LEAST_WEIGHT))
    is_rare = 8 * ranked[0]["count"] * weight <= group_shingles
    n_probes = F.col("n_shared") - F.ceil(percent * F.col("size") / 100) + 1
    return sets.withColumn(
        "median", ranked[F.expr("size(ranked) div 2")]["count"]
    ).select(
        F.array_min(typical["shingle"]).alias("anchor"),
        F.xxhash64(
            F.when(is_rare, ranked[0]["shingle"]).otherwise(F.col("doc_id"))
        ).alias("place"),
        "doc_id",
        "size",
        F.col("n_twins").alias("copies"),
        ranked["shingle"].alias("shingles"),
        F.slice(ranked["shingle"], 1, n_probes).alias("probes"),
        weight.alias("weight"),
        F.lit(False).alias("connected"),
    )


def _find_all_edges(members: DataFrame, percent: int, group_shingles: int) -> DataFrame:
    """Find every link, but for those among ``connected`` members of one anchor."""
    groups = materialize(_build_groups(members, group_shingles))
    return _links(groups, _find_candidate_group_pairs(groups, percent), percent)


def _find_spanning_edges(
    members: DataFrame, percent: int, group_shingles: int
) -> DataFrame:
    """Find enough links to give the components of :func:`_all_links`.

    The groups of a crowded anchor first meet only along a binary tree. Each large component that
    this finds becomes an anchor of its own, within which the full search has nothing left to find.
    """

    def heavier_than(n_groups: int, rows: DataFrame, key: str) -> DataFrame:
        totals = rows.groupBy(key).agg(F.sum("weight").alias("total"))
        return materialize(
            totals.where(F.col("total") > n_groups * group_shingles).select(key)
        )

    crowded = heavier_than(_CROWDED_GROUPS, members, "anchor")
    if crowded.isEmpty():
        return _find_all_edges(members, percent, group_shingles)
    groups = materialize(_build_groups(members.join(crowded, "anchor"), group_shingles))
    tree = groups.where(F.col("parent") != F.col("family")).select("parent", "group")
    first = materialize(_links(groups, tree.toDF("asker", "group"), percent))

    found = connected_components(first.select("doc_id", "reaches").toDF("a", "b"))
    found = materialize(found.toDF("doc_id", "component"))
    large = found.join(
        heavier_than(1, members.join(found, "doc_id"), "component"), "component"
    )
    regrouped = members.join(large, "doc_id", "left").withColumns(
        {
            "anchor": F.coalesce("component", "anchor"),
            "connected": F.col("component").isNotNull(),
        }
    )
    return first.union(_find_all_edges(materialize(regrouped), percent, group_shingles))


def _build_groups(members: DataFrame, group_shingles: int) -> DataFrame:
    """Partition the sets, and store each group's ``row`` of the matrix and its ``probes``.

    The groups of a ``connected`` anchor are one ``family``, and any other group is a family by
    itself. ``parent`` is the family above it in a binary tree of its anchor's groups.
    """
    anchor = ["anchor", "connected"]
    n_groups = F.ceil(F.sum("weight") / group_shingles).alias("n_groups")

    def family(number: Column) -> Column:
        return F.xxhash64(*anchor, F.when(~F.col("connected"), number))

    @F.arrow_udf(from_arrow_type(GROUP))
    def matrix_row(groups: pa.Array) -> pa.Array:
        return pa.array([pack_group(group.values) for group in groups], GROUP)

    return (
        members.join(materialize(members.groupBy(*anchor).agg(n_groups)), anchor)
        .groupBy(*anchor, F.pmod("place", "n_groups").alias("number"))
        .agg(
            F.collect_list(F.struct("doc_id", "size", "copies", "shingles")).alias(
                "row"
            ),
            F.array_distinct(F.flatten(F.collect_list("probes"))).alias("probes"),
            F.min("size").alias("smallest"),
            F.max("size").alias("largest"),
        )
        .withColumn("row", matrix_row("row"))
        .withColumn("group", F.xxhash64(*anchor, "number"))
        .withColumn("family", family(F.col("number")))
        .withColumn("parent", family(F.shiftright("number", 1)))
    )


def _find_candidate_group_pairs(groups: DataFrame, percent: int) -> DataFrame:
    """Pair each ``group`` with the other families that share a probe with it, each pair only once.

    A lone group is the ``asker`` of a large family, and so meets only those that it touches there.
    """
    probe = F.explode("probes").alias("shingle")
    columns = groups.select(
        probe, "connected", "family", "smallest", "largest", "group"
    )
    askers = (
        columns.groupBy("shingle", "connected", "family")
        .agg(F.min("smallest"), F.max("largest"))
        .toDF("shingle", "its_connected", "asker", "its_smallest", "its_largest")
    )
    of_one_kind = F.col("connected") == F.col("its_connected")
    asks = F.when(of_one_kind, F.col("asker") < F.col("family")).otherwise(
        F.col("connected")
    )
    shortest = F.least("largest", "its_largest")
    longest = F.greatest("smallest", "its_smallest")
    return (
        columns.join(askers.hint("merge"), "shingle")
        .where(asks & (100 * shortest >= percent * longest))
        .select("asker", "group")
        .distinct()
    )


def _links(groups: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """Search each group for its own members, and for those of the families paired with it.

    Returns ``n_links`` and a set that it ``reaches`` for every linked set, in one or more rows.
    """
    foreign = (
        pairs.join(groups.select("family", "row").toDF("asker", "queries"), "asker")
        .repartition(get_parallelism(groups.sparkSession), "group")
        .join(groups.select("group", "row").hint("merge"), "group")
        .select("row", "queries")
    )
    unexplored = groups.where(~F.col("connected") & (F.size("row.ids") > 1))
    own = unexplored.select("row", F.lit(None).alias("queries"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                find_edges(
                    Group(queries) if queries.is_valid else group, group, percent
                )
                for group, queries in zip(map(Group, batch["row"]), batch["queries"])
            ]
            yield pa.record_batch(
                list(np.hstack(found)), ["doc_id", "reaches", "n_links"]
            )

    links = foreign.union(own).mapInArrow(
        compare, "doc_id bigint, reaches bigint, n_links bigint"
    )
    return links.groupBy("doc_id", "reaches").agg(F.sum("n_links").alias("n_links"))


def _propagate_to_documents(
    profiles: DataFrame, classes: DataFrame, twins: DataFrame, links: DataFrame
) -> DataFrame:
    """Hand each leader's results to its twins, and each set's results to its copies."""
    components = connected_components(links.select("doc_id", "reaches").toDF("a", "b"))
    n_near = links.groupBy("doc_id").sum("n_links").toDF("leader", "n_near")
    linked = materialize(components.toDF("leader", "component").join(n_near, "leader"))
    among_twins = F.when(F.col("alike"), F.col("leader"))
    n_peers = F.when(F.col("alike"), F.col("n_twins")).otherwise(F.col("copies")) - 1
    by_class = materialize(
        classes.join(twins, "doc_id", "left")
        .withColumn("leader", F.coalesce("leader", "doc_id"))
        .join(linked, "leader", "left")
        .select(
            "signature",
            F.coalesce("component", among_twins, "doc_id").alias("component"),
            (n_peers + F.coalesce("n_near", F.lit(0))).alias("n_links"),
        )
    )
    return profiles.join(by_class, "signature", "left").select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "text_hash",
    )
