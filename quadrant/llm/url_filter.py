"""Judge page addresses by long lists of allowed and blocked sites."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quadrant.llm.filter_cascade import build_cascade, key_hashes
from quadrant.llm.line_dedup import UPPER


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The part of a URL between ``://`` and the next ``/``, ``?`` or ``#``, with
    A-Z lower-cased, and what follows up to ``?`` or ``#``. Both are empty for
    null and for a URL without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3))
    place = F.substring_index(F.substring_index(rest, "?", 1), "#", 1)
    host = F.substring_index(place, "/", 1)
    path = F.substr(place, F.char_length(host) + 1)
    return (F.coalesce(F.translate(host, UPPER, UPPER.lower()), F.lit("")), F.coalesce(path, F.lit("")))


def judge_urls(pages: DataFrame, entries: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``entry`` and ``verdict`` to ``pages (page_id, url)``.

    ``entries (entry, verdict, priority)`` are hosts with an optional start of a
    path, such as ``example.org`` or ``example.org/news/``. An entry fits its
    host and all subdomains, if the path starts with the entry's. Of the fitting
    ones, those with the highest priority count, and of these the longest. A URL
    that none fits has no entry and the ``default`` verdict.

    Nothing is joined: the entries that could fit the corpus's URLs are the key
    universe of a filter cascade, which every task gets whole. It takes some ten
    bits per listed entry that the corpus could meet. A null or malformed URL
    has an empty host, which no entry fits. Repeated rows are judged alike, and
    null entries are ignored.
    """
    spark = pages.sparkSession
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    slash = F.instr("entry", "/")
    entry_host = F.when(slash > 0, F.substring_index("entry", "/", 1)).otherwise(F.col("entry"))
    entries = entries.dropna().withColumns({
        "labels": F.size(F.split(entry_host, r"\.", -1)),
        "path_chars": F.char_length("entry") - F.char_length(entry_host)})
    # How entries look: there are only so many lengths, however long the list.
    shapes = entries.select("priority", "verdict", "labels", "path_chars").distinct().collect()
    if not shapes:
        return pages.withColumns({"entry": F.lit(None).cast("string"), "verdict": F.lit(default)})
    shapes.sort(key=lambda s: (-s.priority, -s.path_chars, -s.labels, s.verdict))

    def key(entry: Column, shape) -> Column:
        return F.concat(F.lit(f"{shape.priority} {shape.verdict} "), entry)

    possible = F.array(*[
        F.struct(F.lit(-s.priority).alias("later"), (-F.char_length(entry)).alias("shorter"), entry.alias("entry"),
                 F.lit(s.verdict).alias("verdict"), *(h.alias(n) for h, n in zip(key_hashes(key(entry, s)), "ab")))
        for s in shapes
        for entry in [F.when((F.char_length("path") >= s.path_chars) & (F.col("host") != ""), F.concat(
            F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.path_chars)))]])
    pages = pages.withColumn("_possible", F.filter(possible, lambda p: p.entry.isNotNull()))
    universe = pages.select(F.inline("_possible")).select("a", "b")
    full_key = F.concat(F.col("priority").cast("string"), F.lit(" "), "verdict", F.lit(" "), "entry")
    listed = entries.select(*(h.alias(n) for h, n in zip(key_hashes(full_key), "ab")))
    cascade = build_cascade(universe, listed, pages.count() * len(shapes))
    shared = spark.sparkContext.broadcast(cascade)

    @F.arrow_udf("array<boolean>")
    def is_listed(a: pa.Array, b: pa.Array) -> pa.Array:
        answers = shared.value.contains(a.flatten().to_numpy(), b.flatten().to_numpy())
        offsets = np.append(0, np.cumsum(a.value_lengths().to_numpy())).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(answers))

    hits = F.arrays_zip("_possible", is_listed("_possible.a", "_possible.b").alias("hit"))
    best = F.array_min(F.transform(F.filter(hits, lambda h: h.hit), lambda h: h["_possible"]))
    return (pages.withColumn("_best", best)
            .withColumns({"entry": F.col("_best.entry"), "verdict": F.coalesce("_best.verdict", F.lit(default))})
            .drop("_possible", "_best"))
