"""What customers write about in their reviews.

A topic model (latent Dirichlet allocation) finds groups of words that occur together in
review texts.  Each review counts for the topic that takes the largest part of it, so the
scores show which topics go with unhappy customers.
"""

from __future__ import annotations

import unicodedata

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, RegexTokenizer, StopWordsRemover
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.plans.models import is_holdout, review_text
from mercato.session import ensure_checkpoint_dir
from mercato.sources.tables import read_sources


def _stop_words() -> list[str]:
    """Portuguese function words without accents, as review texts are compared without
    them.  "Not" stays a word, as it tells complaints from praise."""
    known = StopWordsRemover.loadDefaultStopWords("portuguese")
    plain = {unicodedata.normalize("NFKD", w).encode("ascii", "ignore").decode() for w in known}
    return sorted(plain - {"nao"})


def review_words(reviews: DataFrame) -> DataFrame:
    """The words of each different review row with a message: (review_score, held_out, words).

    Rows are dealt and sorted by their content, so that fitting sees them in the same
    order in every run with the same number of shuffle partitions."""
    spark = reviews.sparkSession
    ensure_checkpoint_dir(spark)
    texts = reviews.where(F.col("review_comment_message").isNotNull()).select(
        "review_id",
        "order_id",
        "review_score",
        F.coalesce(is_holdout("review_id"), F.lit(False)).alias("held_out"),
        review_text("review_comment_title", "review_comment_message").alias("text"),
    )
    split = RegexTokenizer(inputCol="text", outputCol="every_word", pattern="[^a-z]+", minTokenLength=3)
    remove = StopWordsRemover(inputCol="every_word", outputCol="words", stopWords=_stop_words())
    keys = ["review_id", "order_id", "text", "review_score"]
    dealt = texts.distinct().repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), *keys)
    rows = remove.transform(split.transform(dealt.sortWithinPartitions(*keys)))
    return rows.select("review_score", "held_out", "words").checkpoint(eager=True)


def review_topics(
    reviews: DataFrame, topics: int = 8, passes: int = 20, vocabulary: int = 5000, least_reviews: int = 5, shown: int = 10
) -> DataFrame:
    """One row per topic: its ``shown`` most likely words, the reviews that are mainly about
    it, their mean score and the share of scores up to 2.

    The words of the model are the ``vocabulary`` most used ones that occur in at least
    ``least_reviews`` reviews.  Reviews without any of them form a row with a NULL topic,
    so that the counts add up to all different reviews with a message.  Review ids ending
    in 'e' or 'f' are not learned from; ``held_out_loss`` is the model's negative log
    likelihood per word on them (at most; lower is better), the same in every row, and NULL
    where there are none."""
    spark = reviews.sparkSession
    rows = review_words(reviews)
    used = rows.where("not held_out").select(F.explode(F.array_distinct("words")).alias("word"))
    used = used.groupBy("word").agg(F.count(F.lit(1)).alias("reviews")).where(F.col("reviews") >= least_reviews)
    words = [r["word"] for r in used.orderBy(F.desc("reviews"), "word").limit(vocabulary).collect()]

    described, loss = [], None
    topic = F.lit(None).cast("int")
    if words:
        rows = CountVectorizerModel.from_vocabulary(words, inputCol="words", outputCol="features").transform(rows)
        # Every pass of the fit reads the vectors, so words are looked up once before it.
        has_word = F.exists("words", lambda w: w.isin(words)).alias("has_word")
        rows = rows.select("review_score", "held_out", "features", has_word).checkpoint(eager=True)
        known = rows.where("has_word")
        # Every pass reads all reviews; sampled passes would differ between runs.
        lda = LDA(k=topics, maxIter=passes, seed=17, optimizer="online", subsamplingRate=1.0)
        model = lda.fit(known.where("not held_out"))
        held_out = known.where("held_out")
        loss = None if held_out.isEmpty() else model.logPerplexity(held_out)
        for found in model.describeTopics(shown).collect():
            described.append((found["topic"] + 1, [words[i] for i in found["termIndices"]]))
        rows = model.transform(rows).withColumn("parts", vector_to_array("topicDistribution"))
        largest = F.array_max("parts")
        topic = F.when(largest > 0, F.array_position("parts", largest).cast("int"))

    counts = rows.groupBy(topic.alias("topic")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        F.avg((F.col("review_score") <= 2).cast("double")).alias("low_share"),
    )
    names = spark.createDataFrame(described, "topic int, words array<string>")
    return names.join(counts, "topic", "full").select(
        "topic", "words", F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_score", "low_share", F.lit(loss).cast("double").alias("held_out_loss")
    )


def review_topics_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Topics of all reviews in a folder of source tables."""
    return review_topics(read_sources(spark, source_dir, "order_reviews")["order_reviews"])
