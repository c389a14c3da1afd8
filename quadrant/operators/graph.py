"""Collaboration graphs from a credit list.

A credit record is ``Name<TAB>credit`` followed by ``\\n<TABS>credit`` lines.
Records become a membership table ``(entity, grp)``: a person and a title
they are credited on. Two people are linked when they share a title.

Scale notes:

* Searches (distances, components, separation) walk the bipartite membership
  table entity -> title -> entity instead of the person-to-person edge list.
  A title with ``n`` members costs ``n`` rows per visit rather than ``n^2``
  edges, and every title is expanded at most twice per search (when first
  reached, and when its members form the next frontier), so a whole search
  costs a few passes over the memberships however large the casts are.
* Every hop's new rows are written as a table in the session's checkpoint folder:
  plans stay small, and a lost executor recomputes from the last hop.
* The memberships of an iterative job lie in two tables, in buckets by person and
  by title, so its joins move only frontiers, ranks and sums.
* Degrees, PageRank and shared-title pairs add up titles' totals and correct for
  people who share several titles, so a title with a third of all credits never
  forms its pairs.
* The full person-to-person edge list is built only where the answer is the
  pairs themselves (edges, adjacency lists). Its self-join on the title is
  skew-prone; adaptive execution splits an oversized title's partition across
  tasks (``spark.sql.adaptive.skewJoin.enabled``).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quadrant.functions import approx_distinct, strip_c0
from quadrant.operators.components import connected
from quadrant.operators.ordering import global_top_k, number_in_order
from quadrant.session import IntermediateTables

DISTANCE_SCHEMA = T.StructType([
    T.StructField("entity", T.StringType(), False),
    T.StructField("distance", T.IntegerType(), False),
])


# ---------------------------------------------------------------- ingest

def _trimmed_record() -> F.Column:
    return F.regexp_replace(F.col("record"), r"\A\n+", "")


def _has_name(rec: F.Column) -> F.Column:
    return F.instr(rec, "\t") > 1


def load_memberships(records: DataFrame) -> DataFrame:
    """``(record_id, line_no, entity, grp)``, one row per usable credit line.

    Leading newlines of a record are removed. A record without a tab, or with
    nothing before its first tab, yields nothing. The name is the text before
    the first tab, unchanged; the rest is split on ``\\n`` into lines numbered
    from 1, each stripped of U+0000..U+0020 at both ends and cut at its first
    double space. Empty titles are dropped; repeated credits stay.
    """
    rec = _trimmed_record()
    named = records.select("record_id", rec.alias("_rec")).where(_has_name(F.col("_rec")))
    body = F.get(F.split(F.col("_rec"), "\t", 2), 1)
    lines = named.select(
        "record_id",
        F.substring_index(F.col("_rec"), "\t", 1).alias("entity"),
        F.posexplode(F.split(body, "\n", -1)).alias("_pos", "_line"),
    )
    grp = F.substring_index(strip_c0(F.col("_line")), "  ", 1)
    return (
        lines.select("record_id", (F.col("_pos") + 1).cast("int").alias("line_no"), "entity",
                     grp.alias("grp"))
        .where(F.length("grp") > 0)
    )


def unusable_records(records: DataFrame) -> DataFrame:
    """Records without a usable name (no tab, or nothing before the first tab)."""
    return records.where(~_has_name(_trimmed_record())).select("record_id", "record")


def distinct_memberships(memberships: DataFrame) -> DataFrame:
    """Each (entity, grp) once; repeated credits collapse."""
    return memberships.select("entity", "grp").distinct()


def membership_counts(memberships: DataFrame) -> DataFrame:
    """Exact distinct people and titles."""
    return memberships.agg(
        F.count_distinct("entity").alias("n_entities"),
        F.count_distinct("grp").alias("n_groups"),
    )


def distinct_counts_approx(memberships: DataFrame) -> DataFrame:
    """HyperLogLog++ estimates of distinct people and titles, in one pass."""
    return memberships.agg(
        approx_distinct("entity").alias("approx_entities"),
        approx_distinct("grp").alias("approx_groups"),
    )


# ---------------------------------------------------------------- pairs

def cooccurrence_edges(memberships: DataFrame) -> DataFrame:
    """Every ordered pair (src, dst) of different people sharing a title, once."""
    m = distinct_memberships(memberships)
    a = m.select(F.col("entity").alias("src"), "grp")
    b = m.select(F.col("entity").alias("dst"), "grp")
    return a.join(b, "grp").where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """Each person's distinct collaborators, sorted in binary order."""
    return (
        edges.groupBy(F.col("src").alias("entity"))
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
        .withColumn("n_neighbors", F.size("neighbors").cast("long"))
    )




# ----------------------------------------------------------------
# Sums over distinct collaborators. Adding up a title's total for each of a
# person's titles counts a collaborator once per shared title. So what people
# who share several titles have counted too often is taken off again. No pair is
# formed of people who share only one title, however large that title is.

class Credits(NamedTuple):
    """Distinct memberships ``(entity, grp)``, twice: for joins by person and by title."""

    by_entity: DataFrame
    by_grp: DataFrame

    @classmethod
    def written(cls, memberships: DataFrame, tables: IntermediateTables) -> Credits:
        by_entity = tables.cut_by(distinct_memberships(memberships), "entity")
        return cls(by_entity, tables.cut_by(by_entity, "grp"))


class Numbered(NamedTuple):
    """Distinct memberships with numbers for people and titles, which are shorter
    than names wherever rows are moved."""

    m: DataFrame       #: ``(entity, grp)``, both numbers
    people: DataFrame  #: ``(entity, name)``

    @classmethod
    def written(cls, memberships: DataFrame, tables: IntermediateTables) -> Numbered:
        named = tables.cut(distinct_memberships(memberships))
        number = F.monotonically_increasing_id()
        people = tables.cut(named.select(F.col("entity").alias("name")).distinct().withColumn("entity", number))
        titles = tables.cut(named.select(F.col("grp").alias("title")).distinct().withColumn("grp", number))
        m = (named.toDF("name", "title").join(people, "name").join(titles, "title").select("entity", "grp"))
        return cls(tables.cut(m), people)

    def named(self, rows: DataFrame, column: str = "entity") -> DataFrame:
        """``rows`` with names for the numbers in ``column``."""
        names = self.people.select(F.col("entity").alias(column), "name")
        return rows.join(names, column).drop(column).withColumnRenamed("name", column)


def shared_pairs(m: DataFrame, tables: IntermediateTables) -> DataFrame:
    """``(a, b, n_shared)`` for every pair of people, once, who share two or more of
    the distinct memberships ``m (entity, grp)``, both numbers.

    Whole casts go to where a person's titles are put together, and pairs are
    counted there. That would be too much for a title whose cast is larger than the
    square root of all memberships. There are few of these, at most that root again.
    Who shares one of them counts only with another title in common: a smaller one,
    where the pair is met anyway, or a second large one. So people meet on pairs of
    large titles, and what they share of those is looked up in the end.
    """
    casts = m.groupBy("grp").agg(F.count(F.lit(1)).alias("_n"))
    size = m.agg(F.count(F.lit(1))).scalar()
    large = tables.cut(m.join(casts.where(F.col("_n") * F.col("_n") > size).select("grp"), "grp")
                       .groupBy("entity").agg(F.sort_array(F.collect_list("grp")).alias("large")))
    small = m.join(casts.where((F.col("_n") > 1) & (F.col("_n") * F.col("_n") <= size)).select("grp"), "grp")
    # The last bit of a member tells whether they are in a large title.
    member = (2 * F.col("entity") + F.col("in_large").isNotNull().cast("long")).alias("member")
    cast = F.sort_array(F.collect_list("member")).alias("cast")
    in_small = (small.join(large.select("entity", F.lit(1).alias("in_large")), "entity", "left")
                .select("grp", member).groupBy("grp").agg(cast).select("cast", F.lit(1).alias("small")))
    two = F.explode(F.flatten(F.transform("large", lambda g: F.transform(
        F.filter("large", lambda h: h > g), lambda h: F.struct(g.alias("g"), h.alias("h"))))))
    in_two = (large.where(F.size("large") > 1).select((2 * F.col("entity") + 1).alias("member"), two.alias("two"))
              .groupBy("two").agg(cast).select("cast", F.lit(0).alias("small")))
    after = (in_small.unionByName(in_two).select("small", "cast", F.posexplode("cast").alias("at", "a"))
             .where(F.col("at") + 1 < F.size("cast"))
             .select("a", "small", F.slice("cast", F.col("at") + 2, F.size("cast")).alias("after")))
    pairs = (after.repartition("a").select("a", "small", F.explode("after").alias("b"))
             .groupBy("a", "b").agg(F.sum("small").alias("n_shared")))
    both_large = (F.col("a") % 2 == 1) & (F.col("b") % 2 == 1)
    pairs = tables.cut(pairs.where((F.col("n_shared") > 1) | both_large).select(
        F.shiftright("a", 1).alias("a"), F.shiftright("b", 1).alias("b"), "n_shared", both_large.alias("look")))
    looked = (pairs.where("look").join(large.toDF("a", "_a"), "a").join(large.toDF("b", "_b"), "b")
              .withColumn("n_shared", F.col("n_shared") + F.size(F.array_intersect("_a", "_b"))))
    columns = ["a", "b", "n_shared"]
    return pairs.where("NOT look").select(columns).unionByName(looked.where("n_shared > 1").select(columns))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Each of ``pairs (a, b, n_shared)`` as (a, b) and as (b, a)."""
    return pairs.select(F.inline(F.array(
        F.struct("a", "b", "n_shared"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n_shared"))))


def shared_titles(memberships: DataFrame) -> DataFrame:
    """``(a, b, n_shared)`` for every ordered pair of people who share two or
    more of the distinct ``memberships (entity, grp)``."""
    with IntermediateTables(memberships.sparkSession) as tables:
        numbered = Numbered.written(memberships, tables)
        named = numbered.named(numbered.named(shared_pairs(numbered.m, tables), "a"), "b")
        return both_ways(tables.keep(named))


def collaborator_parts(values: DataFrame, credits: Credits, shared: DataFrame) -> DataFrame:
    """``(entity, part)``, which add up to the sum of ``values (entity, y)`` over
    each person's distinct collaborators. ``shared`` comes from ``shared_titles``."""
    held = credits.by_entity.join(values, "entity")
    titles = held.groupBy("grp").agg(F.sum("y").alias("_title"))
    through = credits.by_grp.join(titles, "grp").select("entity", F.col("_title").alias("part"))
    own = held.select("entity", (-F.col("y")).alias("part"))
    again = (shared.join(values.withColumnRenamed("entity", "b"), "b")
             .select(F.col("a").alias("entity"), ((1 - F.col("n_shared")) * F.col("y")).alias("part")))
    return through.unionByName(own).unionByName(again)


def collaborator_sums(values: DataFrame, credits: Credits, shared: DataFrame) -> DataFrame:
    """``(entity, total)`` of ``collaborator_parts``."""
    return collaborator_parts(values, credits, shared).groupBy("entity").agg(F.sum("part").alias("total"))


def _counts(m: DataFrame, tables: IntermediateTables) -> DataFrame:
    """``(entity, n_collaborators)`` of numbered memberships."""
    ones = m.select("entity").distinct().withColumn("y", F.lit(1).cast("long"))
    shared = both_ways(shared_pairs(m, tables))
    return collaborator_sums(ones, Credits(m, m), shared).withColumnRenamed("total", "n_collaborators")


def collaborator_counts(memberships: DataFrame) -> DataFrame:
    """``(entity, n_collaborators)`` for every person, 0 included."""
    with IntermediateTables(memberships.sparkSession) as tables:
        numbered = Numbered.written(memberships, tables)
        return tables.keep(numbered.named(_counts(numbered.m, tables)).select("entity", "n_collaborators"))


def collaborator_count_distribution(memberships: DataFrame) -> DataFrame:
    """How many people have each number of distinct collaborators (0 included)."""
    with IntermediateTables(memberships.sparkSession) as tables:
        counts = _counts(Numbered.written(memberships, tables).m, tables)
        return tables.keep(counts.groupBy("n_collaborators").agg(F.count(F.lit(1)).alias("n_entities")))


def most_connected(memberships: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` people with most distinct collaborators, ties by name."""
    groups = distinct_memberships(memberships).groupBy("entity").agg(
        F.count(F.lit(1)).alias("n_groups"))
    scored = collaborator_counts(memberships).where(F.col("n_collaborators") > 0).join(groups, "entity")
    ranked = global_top_k(scored, [F.col("n_collaborators").desc(), F.col("entity").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "entity", "n_collaborators", "n_groups")


def largest_casts(memberships: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` titles with most distinct people and the edges each implies."""
    sizes = distinct_memberships(memberships).groupBy("grp").agg(
        F.count(F.lit(1)).alias("n_members"))
    ranked = global_top_k(sizes, [F.col("n_members").desc(), F.col("grp").asc()], k)
    return ranked.select(
        F.col("rank").cast("int"), "grp", "n_members",
        (F.col("n_members") * (F.col("n_members") - 1)).alias("n_edges"))


def repeat_collaborations(memberships: DataFrame, min_shared: int = 2) -> DataFrame:
    """Unordered pairs (a < b) sharing at least ``min_shared`` distinct titles,
    of which there must be two or more."""
    with IntermediateTables(memberships.sparkSession) as tables:
        numbered = Numbered.written(memberships, tables)
        shared = shared_pairs(numbered.m, tables).where(F.col("n_shared") >= min_shared)
        named = numbered.named(numbered.named(shared, "a"), "b")
        return tables.keep(named.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), "n_shared"))


# ---------------------------------------------------------------- searches

def _seed_frame(spark: SparkSession, seeds: Sequence[tuple[str, str]]) -> DataFrame:
    schema = T.StructType([
        T.StructField("origin", T.StringType(), False),
        T.StructField("entity", T.StringType(), False),
    ])
    return spark.createDataFrame(list(seeds), schema)


def search(memberships: DataFrame, seeds: DataFrame, max_depth: int | None = None,
           targets: DataFrame | None = None) -> DataFrame:
    """Breadth-first search from many origins at once.

    ``seeds`` holds ``(origin, entity)`` rows at distance 0; rows sharing an
    origin form one search (several entities under one origin give the
    distance to the nearest of them). Returns ``(origin, entity, distance)``
    for everything within ``max_depth`` hops (no limit when None). If
    ``targets`` ``(origin, entity)`` is given, the search of an origin stops
    once all its targets are reached. The whole search also stops as soon as
    a hop finds nothing new.

    A hop goes frontier -> its distinct titles -> their members, minus what
    is already visited. A title is expanded in the hop after it is first
    reached and at most once more (when its members form the next frontier),
    so the total work stays within twice the membership table. Each hop's new
    rows are written to the checkpoint folder; the visited set is the union of
    those pieces. At the end the result is written as one table and the
    intermediate tables of the search are removed.
    """
    with IntermediateTables(memberships.sparkSession) as scope:
        credits = Credits.written(memberships, scope)
        visited = scope.cut(seeds.select("origin", "entity").distinct()
                              .withColumn("distance", F.lit(0)))
        frontier = visited
        depth = 0
        while max_depth is None or depth < max_depth:
            if targets is not None:
                missing = targets.join(visited, ["origin", "entity"], "left_anti")
                open_origins = missing.select("origin").distinct()
                frontier = frontier.join(open_origins, "origin", "left_semi")
            groups = frontier.join(credits.by_entity, "entity").select("origin", "grp").distinct()
            reached = groups.join(credits.by_grp, "grp").select("origin", "entity").distinct()
            new, n_new = scope.cut_counted(
                reached.join(visited, ["origin", "entity"], "left_anti")
                .withColumn("distance", F.lit(depth + 1)))
            if n_new == 0:
                break
            depth += 1
            visited = visited.unionByName(new)
            frontier = new
        return scope.keep(visited)


def shortest_distances(memberships: DataFrame, source: str, max_depth: int = 6) -> DataFrame:
    """``(entity, distance)`` within ``max_depth`` hops of ``source``.

    The source is at distance 0 even when absent from the data.
    """
    seeds = _seed_frame(memberships.sparkSession, [(source, source)])
    return search(memberships, seeds, max_depth).select(
        "entity", F.col("distance").cast("int"))


def collaboration_paths(memberships: DataFrame, source: str, max_depth: int = 6) -> DataFrame:
    """How everyone within ``max_depth`` hops is linked to ``source``:
    ``(entity, step, from_entity, grp, to_entity)``, steps 1 to the distance.

    Everybody is reached from the smallest name among their collaborators one hop
    nearer, through the smallest title both share. In a title only its smallest
    name at each distance can be that, so no pairs of collaborators are formed.
    """
    with IntermediateTables(memberships.sparkSession) as scope:
        m = scope.cut(distinct_memberships(memberships))
        placed = m.join(shortest_distances(m, source, max_depth), "entity")
        nearest = placed.groupBy("grp", (F.col("distance") + 1).alias("distance")).agg(F.min("entity").alias("from_entity"))
        links = scope.cut(placed.join(nearest, ["grp", "distance"]).groupBy("entity", "distance")
                          .agg(F.min(F.struct("from_entity", "grp")).alias("link"))
                          .select("entity", "distance", "link.*"))
        steps = links.select("entity", F.col("distance").alias("step"), "from_entity", "grp",
                             F.col("entity").alias("to_entity"))
        paths = steps
        back = links.select(F.col("entity").alias("to_entity"), "from_entity", "grp")
        for _ in range(1, max_depth):
            steps = (steps.where("step > 1").select("entity", (F.col("step") - 1).alias("step"),
                                                    F.col("from_entity").alias("to_entity"))
                     .join(back, "to_entity").select(paths.columns))
            paths = paths.unionByName(steps)
        return scope.keep(paths)


def nearest_source_distances(memberships: DataFrame, sources: Sequence[str],
                             max_depth: int = 6) -> DataFrame:
    """Distance from each person to the nearest of ``sources``.

    One search seeded with every source at distance 0 gives, hop by hop, the
    minimum over the per-source distance tables (see ``merge_distances``).
    """
    seeds = _seed_frame(memberships.sparkSession, [("*", s) for s in sources])
    return search(memberships, seeds, max_depth).select(
        "entity", F.col("distance").cast("int"))


def merge_distances(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union two distance tables, keeping each entity's smallest distance."""
    return known.unionByName(candidates).groupBy("entity").agg(
        F.min("distance").alias("distance"))


def direct_collaborators(memberships: DataFrame, source: str) -> DataFrame:
    """Everyone sharing a title with ``source``, at distance 1."""
    m = distinct_memberships(memberships)
    groups = m.where(F.col("entity") == F.lit(source)).select("grp")
    return (
        m.join(groups, "grp", "left_semi").select("entity").distinct()
        .where(F.col("entity") != F.lit(source))
        .withColumn("distance", F.lit(1))
    )


def expand_frontier(distances: DataFrame, memberships: DataFrame, depth: int) -> DataFrame:
    """Every collaborator of every person at ``depth``, labelled ``depth + 1``.

    One row per (from_entity, entity) link; candidates are not filtered, so an
    entity reached from several frontier members appears once per member and
    already visited entities appear too.
    """
    m = distinct_memberships(memberships)
    frontier = distances.where(F.col("distance") == depth).select(F.col("entity").alias("from_entity"))
    via = frontier.join(m.withColumnRenamed("entity", "from_entity"), "from_entity")
    return (
        via.join(m, "grp").where(F.col("from_entity") != F.col("entity"))
        .select("from_entity", "entity").distinct()
        .withColumn("distance", F.lit(depth + 1))
    )


def distance_histogram(distances: DataFrame, max_depth: int = 6) -> DataFrame:
    """People at each distance 1..max_depth, zeros included."""
    spark = distances.sparkSession
    counts = distances.groupBy("distance").agg(F.count(F.lit(1)).alias("n_entities"))
    levels = spark.range(1, max_depth + 1).select(F.col("id").cast("int").alias("distance"))
    return levels.join(counts, "distance", "left").select(
        "distance", F.coalesce("n_entities", F.lit(0).cast("long")).alias("n_entities"))


def reach_rate(distances: DataFrame, memberships: DataFrame, max_depth: int = 6) -> DataFrame:
    """Share of all people within ``max_depth`` hops, in basis points and percent."""
    spark = distances.sparkSession
    reached = distances.where(F.col("distance").between(1, max_depth)).agg(
        F.count(F.lit(1))).scalar()
    people = memberships.agg(F.count_distinct("entity")).scalar()
    row = spark.range(1).select(reached.alias("n_reached"), people.alias("n_entities"))
    bp = F.when(F.col("n_entities") > 0,
                F.expr("n_reached * 10000 div n_entities")).cast("long")
    return row.select(
        "n_reached", "n_entities", bp.alias("basis_points"),
    ).withColumn(
        "percent",
        F.when(F.col("basis_points").isNotNull(),
               F.format_string("%d.%02d%%", F.expr("basis_points div 100"),
                               F.col("basis_points") % 100)))


def entities_at_distance(distances: DataFrame, depth: int = 6) -> DataFrame:
    """People at exactly ``depth``, numbered from 1 in binary name order."""
    at = distances.where(F.col("distance") == depth).select("entity")
    numbered = number_in_order(at, ["entity"], name="position", start=1)
    return numbered.select(F.col("position").cast("int"), "entity")


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each person with the smallest name in their component.

    Everyone in a title is linked to its first person, and the graph of these
    links is contracted round by round (``connected``).
    """
    with IntermediateTables(memberships.sparkSession) as scope:
        m = scope.cut(distinct_memberships(memberships))
        first = m.groupBy("grp").agg(F.min("entity").alias("b"))
        links = m.withColumnRenamed("entity", "a").join(first, "grp").where("a != b").select("a", "b").distinct()
        roots = connected(links, scope)
        components = scope.cut(roots.groupBy("root").agg(
            F.min("node").alias("component"), F.count(F.lit(1)).alias("component_size")))
        people = m.select("entity").distinct().join(roots.withColumnRenamed("node", "entity"), "entity", "left")
        return scope.keep(people.join(components, "root", "left").select(
            "entity", F.coalesce("component", "entity").alias("component"),
            F.coalesce("component_size", F.lit(1).cast("long")).alias("component_size")))


def pairwise_separation(memberships: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Fewest links between each given pair, without a depth limit.

    0 when a equals b; null when either is absent or no path exists. One
    multi-origin search runs for all distinct ``a`` at once and each origin
    stops as soon as its targets are found.
    """
    spark = memberships.sparkSession
    pair_schema = T.StructType([T.StructField("a", T.StringType(), False),
                                T.StructField("b", T.StringType(), False)])
    wanted = spark.createDataFrame(list(pairs), pair_schema)
    with IntermediateTables(spark) as scope:
        m = scope.cut(distinct_memberships(memberships))
        people = m.select("entity").distinct()
        present = scope.cut(wanted.join(people.withColumnRenamed("entity", "a"), "a", "left_semi")
                            .join(people.withColumnRenamed("entity", "b"), "b", "left_semi"))
        seeds = present.select(F.col("a").alias("origin"), F.col("a").alias("entity")).distinct()
        targets = present.select(F.col("a").alias("origin"), F.col("b").alias("entity")).distinct()
        found = search(m, seeds, None, targets)
    dist = found.select(F.col("origin").alias("a"), F.col("entity").alias("b"), "distance")
    return wanted.join(dist, ["a", "b"], "left").select("a", "b", F.col("distance").cast("int"))


def pagerank(memberships: DataFrame, damping: float = 0.85, tol: float = 3e-3,
             max_iter: int = 300) -> DataFrame:
    """PageRank on the collaboration graph (people with a collaborator).

    ``r(v) = (1 - d) / N + d * sum over collaborators u of r(u) / deg(u)``,
    summed through titles (``collaborator_sums``). The iteration starts from
    degree-proportional ranks, the exact answer when ``d`` is 1. As links go both
    ways, all its errors shrink without turning, and a step may go further than
    the sum says (Chebyshev's semi-iteration): at 0.85 each leaves 0.56 of the
    error instead of 0.85.

    Each iteration's ranks are written out, and the loop ends once no rank moved
    by more than ``tol`` of itself, which at 0.85 leaves a relative error of about
    as much. Ranks sum to 1. Raises
    ``RuntimeError`` if ``max_iter`` iterations don't get there.
    """
    with IntermediateTables(memberships.sparkSession) as scope:
        numbered = Numbered.written(memberships, scope)
        credits = Credits.written(numbered.m, scope)
        shared = scope.cut_by(both_ways(shared_pairs(numbered.m, scope)), "b")
        ones = credits.by_entity.select("entity").distinct().withColumn("y", F.lit(1).cast("long"))
        degrees, stats = scope.cut_observed(
            collaborator_sums(ones, credits, shared).where("total > 0"),
            {"n": F.count(F.lit(1)), "m": F.sum("total")})
        if not stats["n"]:
            return scope.keep(numbered.named(degrees).select("entity", F.lit(0.0).alias("rank")))
        start = F.col("total") / F.lit(float(stats["m"]))
        ranks = degrees.select("entity", "total", start.alias("rank"), start.alias("before"))
        step = 1.0
        for k in range(max_iter):
            if k:
                step = 1 / (1 - damping ** 2 * step / (2 if k == 1 else 4))
            parts = collaborator_parts(
                ranks.select("entity", (F.col("rank") / F.col("total")).alias("y")), credits, shared)
            # Each person's own row goes through the sum, so it needn't be joined again.
            sums = parts.unionByName(ranks, allowMissingColumns=True).groupBy("entity").agg(
                F.sum("part").alias("_sum"), *[F.max(name).alias(name) for name in ("total", "rank", "before")])
            following = F.lit((1.0 - damping) / stats["n"]) + damping * F.col("_sum")
            new = sums.where("total IS NOT NULL").select(
                "entity", "total", (F.col("before") + step * (following - F.col("before"))).alias("rank"),
                F.col("rank").alias("before"))
            change = F.max(F.abs(F.col("rank") - F.col("before")) / F.col("rank"))
            ranks, moved = scope.cut_observed(new, {"by": change})
            if moved["by"] < tol:
                total = ranks.agg(F.sum("rank")).scalar()
                return scope.keep(numbered.named(ranks).select("entity", (F.col("rank") / total).alias("rank")))
        raise RuntimeError(f"ranks still moved by {moved['by']:.2g} of themselves after {max_iter} iterations")


def sample_entities(memberships: DataFrame, n: int, seed: int = 7) -> DataFrame:
    """A repeatable sample of ``n`` distinct people: those with the smallest
    seeded hash of their name (a uniform sample that needs no collecting)."""
    people = memberships.select("entity").distinct()
    picked = global_top_k(people.withColumn("_h", F.xxhash64(F.lit(seed), "entity")),
                          [F.col("_h").asc(), F.col("entity").asc()], n)
    return picked.select("entity")


def average_separation(memberships: DataFrame, n_sources: int = 32, seed: int = 7) -> DataFrame:
    """Estimate the mean degrees of separation over connected pairs.

    Runs one unbounded multi-origin search from a hashed sample of people and
    averages the distances to everyone they reach (themselves excluded). The
    mean over sampled origins is an unbiased estimate of the mean over all
    connected ordered pairs weighted by origin.
    """
    sources = sample_entities(memberships, n_sources, seed)
    seeds = sources.select(F.col("entity").alias("origin"), "entity")
    found = search(memberships, seeds, None).where(F.col("distance") > 0)
    return found.agg(
        F.count_distinct("origin").alias("n_sources"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("distance").alias("mean_separation"),
        F.max("distance").cast("int").alias("max_separation"),
    )


def six_degrees_report(memberships: DataFrame, distances: DataFrame, max_depth: int = 6) -> DataFrame:
    """Report lines ``(line_no, line)``: people, titles, counts at distance
    1..max_depth (zeros included), then the names at ``max_depth`` in binary
    order. Names are numbered with a range-partitioned sort, not in one task.
    """
    counts = membership_counts(memberships)
    totals = counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("line_no"), F.col("n_entities").cast("string").alias("line")),
        F.struct(F.lit(2).alias("line_no"), F.col("n_groups").cast("string").alias("line")),
    )).alias("r")).select("r.line_no", "r.line")
    hist = distance_histogram(distances, max_depth).select(
        (F.col("distance") + 2).alias("line_no"), F.col("n_entities").cast("string").alias("line"))
    names = entities_at_distance(distances, max_depth).select(
        (F.col("position") + 2 + max_depth).alias("line_no"), F.col("entity").alias("line"))
    return totals.unionByName(hist).unionByName(names).select(
        F.col("line_no").cast("int"), "line")


def write_report(report: DataFrame, path: str) -> None:
    """Write report lines as one text file in line order, replacing ``path``."""
    (report.repartition(1).sortWithinPartitions("line_no").select("line")
     .write.mode("overwrite").option("lineSep", "\n").text(path))

