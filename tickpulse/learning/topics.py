"""Topic modelling of news headlines.

A headline is too short to mix topics, so topics are clusters of TF-IDF vectors under cosine similarity. Terms are
hashed into fixed-width vectors, which bounds the model size regardless of the vocabulary size.

A document in this module is a distinct set of headline terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickpulse.functions.arithmetic import percent
from tickpulse.operators.cosine_clusters import CosineClusters
from tickpulse.operators.versions import select_last_version
from tickpulse.plans.inputs import load_news
from tickpulse.session import get_shuffle_parallelism
from tickpulse.workspace import cached, checkpoint_to_shared_storage, shared

NUM_TOPICS = 24
TERMS_PER_TOPIC = 5
NUM_HASH_BUCKETS = 1 << 16

# Number of seed candidates collected per scan. This affects the number of scans, but not which seeds are chosen.
_CANDIDATE_BATCH_SIZE = 5000

# K-means has converged once an iteration reassigns at most this fraction of the documents.
_CONVERGENCE_TOLERANCE = 0.001


def with_terms(articles: DataFrame) -> DataFrame:
    """Add ``terms``: the sorted, distinct words of the full headline, excluding English stop words."""
    stop_words = F.split(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    words = F.regexp_extract_all(F.lower("headline"), F.lit(r"\p{L}{2,}"), 0)
    return articles.withColumn("terms", F.sort_array(F.array_except(words, stop_words)))


def _find_farthest_points(clusters: CosineClusters, docs: DataFrame) -> pa.Table:
    """Return the documents least similar to any centroid, farthest first. ``rank`` is a hash that breaks ties."""
    clusters_bc = shared(docs.sparkSession, clusters)

    @F.arrow_udf("double")
    def max_similarity(term_buckets: pa.Array) -> pa.Array:
        return pa.array(clusters_bc.value.likeness(term_buckets), pa.float64())

    scored = docs.select(
        "buckets",
        max_similarity("buckets").alias("likeness"),
        F.xxhash64("terms").alias("rank"),
    )
    farthest = scored.orderBy("likeness", "rank").limit(_CANDIDATE_BATCH_SIZE).toArrow()
    clusters_bc.destroy()
    return farthest


def _seed_empty_clusters(clusters: CosineClusters, docs: DataFrame) -> CosineClusters:
    """Seed each empty cluster with the document in the full dataset that is farthest from the centroids so far."""
    while len(clusters.empty):
        candidates = _find_farthest_points(clusters, docs)
        if not candidates.num_rows or candidates["likeness"][0].as_py() >= 1:
            break
        is_complete = candidates.num_rows < _CANDIDATE_BATCH_SIZE
        clusters = clusters.seeded_from(
            candidates["buckets"].combine_chunks(),
            candidates["rank"].to_numpy(),
            is_complete,
        )
    return clusters


def _run_kmeans_iteration(
    clusters: CosineClusters, prev_clusters: CosineClusters, docs: DataFrame
) -> tuple[CosineClusters, int]:
    """Run one k-means iteration. Return the updated clusters and the number of reassignments from ``prev_clusters``.

    Tasks emit only partial sums per topic and bucket, plus one extra cell for the reassignment count.
    """
    clusters_bc = shared(docs.sparkSession, (clusters, prev_clusters))
    num_cells = clusters.centres.size

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        (current, previous), sums = clusters_bc.value, np.zeros(num_cells + 1)
        for batch in batches:
            assignments = current.nearest(batch["buckets"])
            sums[:num_cells] += current.sums(batch["buckets"], assignments)
            sums[num_cells] += np.count_nonzero(
                assignments != previous.nearest(batch["buckets"])
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "part": sums[sums != 0]})

    partial_sums = docs.select("buckets").mapInArrow(
        aggregate_partition, "cell long, part double"
    )
    cells, sums = partial_sums.groupBy("cell").sum("part").toArrow().columns
    clusters_bc.destroy()
    totals = np.bincount(cells.to_numpy(), sums.to_numpy(), num_cells + 1)
    return clusters.moved_to(totals[:num_cells]), int(totals[num_cells])


def _fit_until_converged(
    clusters: CosineClusters, docs: DataFrame, num_docs: int
) -> CosineClusters:
    """Iterate k-means until reassignments are within the convergence tolerance and no cluster becomes empty."""
    prev_clusters = clusters
    for iteration in count():
        seeded = _seed_empty_clusters(clusters, docs)
        clusters, num_reassigned = _run_kmeans_iteration(seeded, prev_clusters, docs)
        if (
            iteration
            and num_reassigned <= num_docs * _CONVERGENCE_TOLERANCE
            and len(clusters.empty) == len(seeded.empty)
        ):
            return clusters
        prev_clusters = seeded


def _build_topic_names(
    assigned_docs: DataFrame, num_docs: int, min_doc_freq: int
) -> DataFrame:
    """Name each topic by its top TF-IDF terms, using exact term counts rather than hash buckets."""
    counts = (
        assigned_docs.select("topic", F.explode("terms").alias("term"))
        .groupBy("topic", "term")
        .count()
    )
    counts = counts.withColumn(
        "frequency", F.sum("count").over(Window.partitionBy("term"))
    )
    tf_idf = F.col("count") * F.log(num_docs / F.col("frequency"))
    term_rank = F.row_number().over(
        Window.partitionBy("topic").orderBy(tf_idf.desc(), "term")
    )
    ranked = counts.filter(
        F.col("frequency").between(min_doc_freq, num_docs // 2)
    ).withColumn("place", term_rank)
    topic_name = F.array_join(
        F.sort_array(F.collect_list(F.struct("place", "term")))["term"], " "
    )
    return (
        ranked.filter(F.col("place") <= TERMS_PER_TOPIC)
        .groupBy("topic")
        .agg(topic_name.alias("topic_terms"))
    )


def with_topics(
    articles: DataFrame, topics: int = NUM_TOPICS, min_doc_freq: int = 3
) -> DataFrame:
    """Add a ``topic`` ID and its top ``topic_terms`` to a materialised DataFrame with a ``terms`` column.

    The model is fitted on deduplicated term sets, so a widely syndicated story cannot form a topic on its own.
    Only terms that appear in at least ``min_doc_freq`` and at most half of the documents are used, and a headline
    with no such term gets a null topic. The result does not depend on row order or partitioning.
    """
    spark = articles.sparkSession
    buckets = F.array_distinct(
        F.transform("terms", lambda term: F.pmod(F.hash(term), F.lit(NUM_HASH_BUCKETS)))
    )
    distinct_terms = (
        articles.select("terms")
        .distinct()
        .repartition(get_shuffle_parallelism(spark), "terms")
    )
    with cached(distinct_terms.withColumn("buckets", buckets)) as docs:
        num_docs = docs.count()
        doc_freqs = (
            docs.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count()
        )
        used_buckets, counts = (
            doc_freqs.filter(F.col("count").between(min_doc_freq, num_docs // 2))
            .toArrow()
            .columns
        )
        idf = np.bincount(
            used_buckets.to_numpy(),
            np.log(num_docs / counts.to_numpy()),
            NUM_HASH_BUCKETS,
        )
        model_bc = shared(
            spark,
            _fit_until_converged(
                CosineClusters(idf, np.zeros((topics, NUM_HASH_BUCKETS))),
                docs,
                num_docs,
            ),
        )

        @F.arrow_udf("int")
        def assign_topic(term_buckets: pa.Array) -> pa.Array:
            assignments = model_bc.value.nearest(term_buckets)
            return pa.array(assignments, pa.int32(), mask=assignments < 0)

        topic_names = checkpoint_to_shared_storage(
            _build_topic_names(
                docs.withColumn("topic", assign_topic("buckets")),
                num_docs,
                min_doc_freq,
            )
        )
    labelled = articles.withColumn("topic", assign_topic(buckets)).join(
        F.broadcast(topic_names), "topic", "left"
    )
    return labelled.select(*articles.columns, "topic", "topic_terms")


def compute_daily_topics(news: DataFrame, topics: int = NUM_TOPICS) -> DataFrame:
    """Aggregate article count, share of the day's articles and sentiment per topic and publication date.

    Articles are deduplicated by ``article_id``, keeping the latest scored version.
    """
    columns = ["headline", "news_date", "sentiment", "sentiment_numeric"]
    articles = checkpoint_to_shared_storage(
        with_terms(
            select_last_version(news, "article_id", ["ingested_at"], columns)
        ).drop("headline")
    )
    day_total = F.sum("articles").over(Window.partitionBy("news_date"))
    return (
        with_topics(articles, topics)
        .groupBy("topic", "topic_terms", "news_date")
        .agg(
            F.count("*").alias("articles"),
            F.count_if(F.col("sentiment") == "positive").alias("positive_articles"),
            F.count_if(F.col("sentiment") == "negative").alias("negative_articles"),
            F.avg("sentiment_numeric").alias("avg_sentiment"),
        )
        .withColumn("day_share_pct", percent("articles", day_total))
    )


def headline_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover recurring topics in the news and report their daily volume and sentiment."""
    return compute_daily_topics(load_news(spark, data_dir))
