"""Collaboration-graph queries over the ``credit_records`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quadrant.operators import graph as g
from quadrant.operators.ordering import global_top_k
from quadrant.session import scratch_path
from quadrant.sources import read_indexed_lines, read_table

SOURCE = "Quillon, Ardent (I)"


def _memberships(spark: SparkSession, folder: str) -> DataFrame:
    return g.load_memberships(read_table(spark, folder, "credit_records"))


# DuckDB: credit records turned into membership rows, shared by the statements below.
MEMBERSHIPS_SQL = r"""
WITH named AS (
  SELECT record_id, regexp_replace(record, '^\n+', '') AS rec FROM credit_records
), usable AS (
  SELECT record_id, rec FROM named WHERE strpos(rec, chr(9)) > 1
), lines AS (
  SELECT record_id, substr(rec, 1, strpos(rec, chr(9)) - 1) AS entity,
         string_split(substr(rec, strpos(rec, chr(9)) + 1), chr(10)) AS body
  FROM usable
), exploded AS (
  SELECT record_id, entity, CAST(generate_subscripts(body, 1) AS INTEGER) AS line_no,
         unnest(body) AS line
  FROM lines
), stripped AS (
  SELECT record_id, line_no, entity,
         regexp_replace(regexp_replace(line, '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS s
  FROM exploded
), memberships AS (
  SELECT record_id, line_no, entity,
         CASE WHEN strpos(s, '  ') > 0 THEN substr(s, 1, strpos(s, '  ') - 1) ELSE s END AS grp
  FROM stripped
), m AS (SELECT * FROM memberships WHERE length(grp) > 0)
, dm AS (SELECT DISTINCT entity, grp FROM m)
, edges AS (
  SELECT DISTINCT a.entity AS src, b.entity AS dst FROM dm a JOIN dm b USING (grp)
  WHERE a.entity <> b.entity
)
"""

# DuckDB: hop distances from the source up to six, by recursion over the edges.
DISTANCES_SQL = MEMBERSHIPS_SQL + """
, walk AS (
  WITH RECURSIVE w(entity, distance) AS (
    SELECT 'Quillon, Ardent (I)', 0
    UNION
    SELECT e.dst, w.distance + 1 FROM w JOIN edges e ON e.src = w.entity WHERE w.distance < 6
  ) SELECT entity, CAST(min(distance) AS INTEGER) AS distance FROM w GROUP BY entity
)
"""


def credit_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Membership rows from the credit list; unusable records quarantined."""
    out = scratch_path(spark, "credit_ingest")
    return run_credit_ingest(read_table(spark, folder, "credit_records"), out)["memberships"]


def run_credit_ingest(records: DataFrame, out: str) -> dict:
    """Ingest job over ``(record_id, record)`` rows.

    Writes the membership table (``out/memberships``), records without a
    usable name with their record_id (``out/quarantine``) and the record,
    membership and quarantine counts (``out/report``); each is overwritten.
    """
    spark = records.sparkSession
    g.load_memberships(records).write.mode("overwrite").parquet(f"{out}/memberships")
    g.unusable_records(records).write.mode("overwrite").parquet(f"{out}/quarantine")
    memberships = spark.read.parquet(f"{out}/memberships")
    quarantine = spark.read.parquet(f"{out}/quarantine")
    report = spark.range(1).select(
        records.agg(F.count(F.lit(1))).scalar().alias("n_records"),
        memberships.agg(F.count(F.lit(1))).scalar().alias("n_memberships"),
        quarantine.agg(F.count(F.lit(1))).scalar().alias("n_quarantined"),
    )
    report.write.mode("overwrite").parquet(f"{out}/report")
    return {"memberships": memberships, "quarantine": quarantine,
            "report": spark.read.parquet(f"{out}/report")}


CREDIT_INGEST_SQL = MEMBERSHIPS_SQL + "SELECT record_id, line_no, entity, grp FROM m"


def membership_counts(spark: SparkSession, folder: str) -> DataFrame:
    return g.membership_counts(_memberships(spark, folder))


MEMBERSHIP_COUNTS_SQL = MEMBERSHIPS_SQL + """
SELECT CAST(count(DISTINCT entity) AS BIGINT) AS n_entities,
       CAST(count(DISTINCT grp) AS BIGINT) AS n_groups FROM m
"""


def distinct_entities_approx(spark: SparkSession, folder: str) -> DataFrame:
    return g.distinct_counts_approx(_memberships(spark, folder))


def cooccurrence_edges(spark: SparkSession, folder: str) -> DataFrame:
    return g.cooccurrence_edges(_memberships(spark, folder))


COOCCURRENCE_EDGES_SQL = MEMBERSHIPS_SQL + "SELECT src, dst FROM edges"


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    return g.adjacency_lists(g.cooccurrence_edges(_memberships(spark, folder)))


ADJACENCY_LISTS_SQL = MEMBERSHIPS_SQL + """
SELECT src AS entity, list_sort(list(dst)) AS neighbors, CAST(count(*) AS BIGINT) AS n_neighbors
FROM edges GROUP BY src
"""


def direct_collaborators(spark: SparkSession, folder: str, source: str = SOURCE) -> DataFrame:
    return g.direct_collaborators(_memberships(spark, folder), source)


DIRECT_COLLABORATORS_SQL = MEMBERSHIPS_SQL + """
SELECT dst AS entity, 1 AS distance FROM edges WHERE src = 'Quillon, Ardent (I)'
"""


def shortest_distances(spark: SparkSession, folder: str, source: str = SOURCE,
                       max_depth: int = 6) -> DataFrame:
    return g.shortest_distances(_memberships(spark, folder), source, max_depth)


def collaboration_paths(spark: SparkSession, folder: str, source: str = SOURCE, max_depth: int = 6) -> DataFrame:
    """The chain of people and titles that links everyone within six hops to the source."""
    return g.collaboration_paths(_memberships(spark, folder), source, max_depth)


COLLABORATION_PATHS_SQL = DISTANCES_SQL + """
, nearer AS (
  SELECT w.entity, w.distance, min(e.src) AS from_entity
  FROM walk w JOIN edges e ON e.dst = w.entity JOIN walk v ON v.entity = e.src AND v.distance = w.distance - 1
  GROUP BY ALL
), links AS (
  SELECT n.entity, n.distance, n.from_entity, min(a.grp) AS grp
  FROM nearer n JOIN dm a ON a.entity = n.entity JOIN dm b ON b.entity = n.from_entity AND b.grp = a.grp
  GROUP BY ALL
), paths AS (
  WITH RECURSIVE p(entity, step, from_entity, grp, to_entity) AS (
    SELECT entity, distance, from_entity, grp, entity FROM links
    UNION ALL
    SELECT p.entity, p.step - 1, l.from_entity, l.grp, l.entity FROM p JOIN links l ON l.entity = p.from_entity
  ) SELECT * FROM p
)
SELECT entity, step, from_entity, grp, to_entity FROM paths
"""


SHORTEST_DISTANCES_SQL = DISTANCES_SQL + "SELECT entity, distance FROM walk"


def distance_histogram(spark: SparkSession, folder: str, source: str = SOURCE,
                       max_depth: int = 6) -> DataFrame:
    return g.distance_histogram(shortest_distances(spark, folder, source, max_depth), max_depth)


DISTANCE_HISTOGRAM_SQL = DISTANCES_SQL + """
SELECT CAST(d.distance AS INTEGER) AS distance, CAST(count(w.entity) AS BIGINT) AS n_entities
FROM range(1, 7) d(distance) LEFT JOIN walk w ON w.distance = d.distance
GROUP BY d.distance
"""


def reach_rate(spark: SparkSession, folder: str, source: str = SOURCE,
               max_depth: int = 6) -> DataFrame:
    m = _memberships(spark, folder)
    return g.reach_rate(g.shortest_distances(m, source, max_depth), m, max_depth)


REACH_RATE_SQL = DISTANCES_SQL + """
, t AS (
  SELECT (SELECT count(*) FROM walk WHERE distance BETWEEN 1 AND 6) AS n_reached,
         (SELECT count(DISTINCT entity) FROM m) AS n_entities
), b AS (
  SELECT CAST(n_reached AS BIGINT) AS n_reached, CAST(n_entities AS BIGINT) AS n_entities,
         CASE WHEN n_entities > 0 THEN CAST(n_reached * 10000 // n_entities AS BIGINT) END AS basis_points
  FROM t
)
SELECT n_reached, n_entities, basis_points,
       CASE WHEN basis_points IS NOT NULL THEN
         CAST(basis_points // 100 AS VARCHAR) || '.' || lpad(CAST(basis_points % 100 AS VARCHAR), 2, '0') || '%'
       END AS percent
FROM b
"""


def entities_at_distance(spark: SparkSession, folder: str, source: str = SOURCE,
                         depth: int = 6) -> DataFrame:
    return g.entities_at_distance(shortest_distances(spark, folder, source, depth), depth)


ENTITIES_AT_DISTANCE_SQL = DISTANCES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY entity COLLATE "binary") AS INTEGER) AS position, entity
FROM walk WHERE distance = 6
"""


def frontier_expansion(spark: SparkSession, folder: str, source: str = SOURCE,
                       depth: int = 2) -> DataFrame:
    m = _memberships(spark, folder)
    return g.expand_frontier(g.shortest_distances(m, source, depth), m, depth)


FRONTIER_EXPANSION_SQL = DISTANCES_SQL.replace("WHERE w.distance < 6", "WHERE w.distance < 2") + """
SELECT e.src AS from_entity, e.dst AS entity, 3 AS distance
FROM walk w JOIN edges e ON e.src = w.entity WHERE w.distance = 2
"""


def _most_connected_other(spark: SparkSession, m: DataFrame, source: str) -> str | None:
    """The person with most distinct collaborators other than ``source``
    (ties to the smallest name); two rows come back to the driver."""
    degrees = g.collaborator_counts(m).where(F.col("n_collaborators") > 0)
    top = global_top_k(degrees, [F.col("n_collaborators").desc(), F.col("entity").asc()], 2).collect()
    names = [r["entity"] for r in sorted(top, key=lambda r: r["rank"]) if r["entity"] != source]
    return names[0] if names else None


def nearest_source_distances(spark: SparkSession, folder: str, source: str = SOURCE,
                             max_depth: int = 6) -> DataFrame:
    """Distance to the nearer of ``source`` and the best-connected other person."""
    m = _memberships(spark, folder)
    other = _most_connected_other(spark, m, source)
    sources = [source] + ([other] if other is not None else [])
    return g.nearest_source_distances(m, sources, max_depth)


def largest_casts(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return g.largest_casts(_memberships(spark, folder), k)


LARGEST_CASTS_SQL = MEMBERSHIPS_SQL + """
, sizes AS (SELECT grp, CAST(count(*) AS BIGINT) AS n_members FROM dm GROUP BY grp)
SELECT CAST(row_number() OVER (ORDER BY n_members DESC, grp COLLATE "binary") AS INTEGER) AS rank,
       grp, n_members, n_members * (n_members - 1) AS n_edges
FROM sizes ORDER BY n_members DESC, grp COLLATE "binary" LIMIT 20
"""


def most_connected_entities(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    m = _memberships(spark, folder)
    return g.most_connected(m, k)


MOST_CONNECTED_ENTITIES_SQL = MEMBERSHIPS_SQL + """
, deg AS (SELECT src AS entity, CAST(count(*) AS BIGINT) AS n_collaborators FROM edges GROUP BY src)
, grps AS (SELECT entity, CAST(count(*) AS BIGINT) AS n_groups FROM dm GROUP BY entity)
SELECT CAST(row_number() OVER (ORDER BY n_collaborators DESC, entity COLLATE "binary") AS INTEGER) AS rank,
       entity, n_collaborators, n_groups
FROM deg JOIN grps USING (entity)
ORDER BY n_collaborators DESC, entity COLLATE "binary" LIMIT 20
"""


def collaborator_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return g.collaborator_count_distribution(_memberships(spark, folder))


COLLABORATOR_COUNT_DISTRIBUTION_SQL = MEMBERSHIPS_SQL + """
, people AS (SELECT DISTINCT entity FROM m)
, deg AS (SELECT src AS entity, count(*) AS d FROM edges GROUP BY src)
SELECT CAST(coalesce(d, 0) AS BIGINT) AS n_collaborators, CAST(count(*) AS BIGINT) AS n_entities
FROM people LEFT JOIN deg USING (entity) GROUP BY 1
"""


def repeat_collaborations(spark: SparkSession, folder: str, min_shared: int = 2) -> DataFrame:
    return g.repeat_collaborations(_memberships(spark, folder), min_shared)


REPEAT_COLLABORATIONS_SQL = MEMBERSHIPS_SQL + """
SELECT a.entity AS a, b.entity AS b, CAST(count(*) AS BIGINT) AS n_shared
FROM dm a JOIN dm b USING (grp)
WHERE a.entity COLLATE "binary" < b.entity COLLATE "binary"
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return g.connected_components(_memberships(spark, folder))


def pairwise_separation(spark: SparkSession, folder: str, source: str = SOURCE) -> DataFrame:
    """Separation between ``source`` and each of the three first names in
    binary order (three names come back to the driver to form the pairs)."""
    m = _memberships(spark, folder)
    first = global_top_k(m.select("entity").distinct(), [F.col("entity").asc()], 3).collect()
    pairs = [(source, r["entity"]) for r in sorted(first, key=lambda r: r["rank"])]
    return g.pairwise_separation(m, pairs)


def collaboration_pagerank(spark: SparkSession, folder: str, damping: float = 0.85) -> DataFrame:
    return g.pagerank(_memberships(spark, folder), damping)


def average_separation_estimate(spark: SparkSession, folder: str, n_sources: int = 32) -> DataFrame:
    return g.average_separation(_memberships(spark, folder), n_sources)


def six_degrees_report(spark: SparkSession, folder: str, source: str = SOURCE,
                       max_depth: int = 6) -> DataFrame:
    """Write the separation report as one text file and return its lines."""
    out = scratch_path(spark, "six_degrees_report")
    m = _memberships(spark, folder)
    report = g.six_degrees_report(m, g.shortest_distances(m, source, max_depth), max_depth)
    g.write_report(report, out)
    lines = read_indexed_lines(spark, out)
    return lines.select((F.col("line_index") + 1).cast("int").alias("line_no"), "line")


SIX_DEGREES_REPORT_SQL = DISTANCES_SQL + """
, hist AS (
  SELECT d.distance, count(w.entity) AS n FROM range(1, 7) d(distance)
  LEFT JOIN walk w ON w.distance = d.distance GROUP BY d.distance
)
SELECT 1 AS line_no, CAST(count(DISTINCT entity) AS VARCHAR) AS line FROM m
UNION ALL SELECT 2, CAST(count(DISTINCT grp) AS VARCHAR) FROM m
UNION ALL SELECT CAST(distance + 2 AS INTEGER), CAST(n AS VARCHAR) FROM hist
UNION ALL SELECT CAST(8 + row_number() OVER (ORDER BY entity COLLATE "binary") AS INTEGER), entity
          FROM walk WHERE distance = 6
"""
