"""quadrant: Spark jobs for four kinds of large-scale data work.

* page-view dumps: parse hourly dump lines, count, rank and summarise page hits;
* collaboration graphs: build a co-credit graph from a credit list and measure
  degrees of separation, components and centrality;
* status streams: deduplicate a stream of statuses and publish sliding-window
  leaderboards of the most retweeted posts;
* paired-end reads: group FASTQ lines into records, validate, interleave mates
  and split them into chunk files, plus per-cycle quality statistics.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
built-ins; the caller owns the ``SparkSession``.
"""

__version__ = "0.1.0"
