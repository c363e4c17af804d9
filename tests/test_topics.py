"""Topics of review texts."""

import random

from pyspark.sql import functions as F

from mercato.plans.topics import review_topics, review_topics_query

COLUMNS = "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string"
DELIVERY = ["entrega", "atraso", "correios", "prazo", "transportadora", "demora"]
QUALITY = ["qualidade", "tecido", "lindo", "perfeito", "acabamento", "confortavel"]


def _reviews(spark):
    """Made-up reviews about two things: late deliveries (score 1) and good products (score 5)."""
    draw, rows = random.Random(3), []
    for i in range(200):
        about, score = ((DELIVERY, 1), (QUALITY, 5))[i % 2]
        rows.append((f"{i:031x}{i // 2 % 16:x}", f"o{i}", score, None, " ".join(draw.choices(about, k=8))))
    rows += [rows[0]] * 3
    rows += [("r1", "o1", 3, None, "!!!"), ("r2", "o2", None, "", ""), (None, None, 4, None, "xyzzy"), ("r3", "o3", 5, "lindo", None)]
    return spark.createDataFrame(rows, COLUMNS)


def test_topics_separate_what_reviews_are_about(spark):
    got = {r["topic"]: r for r in review_topics(_reviews(spark), topics=2, shown=6).collect()}
    assert set(got) == {1, 2, None}
    late, good = sorted((got[1], got[2]), key=lambda r: r["mean_score"])
    assert set(late["words"]) == set(DELIVERY) and set(good["words"]) == set(QUALITY)
    assert (late["reviews"], late["mean_score"], late["low_share"]) == (100, 1.0, 1.0)
    assert (good["reviews"], good["mean_score"], good["low_share"]) == (100, 5.0, 0.0)
    # No known word: "!!!", the empty message and the word that occurs once.
    assert got[None]["reviews"] == 3 and got[None]["words"] is None
    # Better than guessing among the twelve words.
    assert 0 < late["held_out_loss"] < 2.48


def test_topics_of_reviews_without_words(spark):
    assert review_topics(spark.createDataFrame([], COLUMNS)).count() == 0
    few = spark.createDataFrame([("a", "b", 5, None, "otimo")], COLUMNS)
    assert [(r["topic"], r["reviews"], r["held_out_loss"]) for r in review_topics(few).collect()] == [(None, 1, None)]


def test_topics_cover_all_reviews_and_repeat(spark, sf001):
    first, second = (sorted(review_topics_query(spark, sf001).collect(), key=str) for _ in range(2))
    assert [(r["topic"], r["words"], r["reviews"]) for r in first] == [(r["topic"], r["words"], r["reviews"]) for r in second]
    reviews = spark.read.parquet(f"{sf001}/order_reviews.parquet").where(F.col("review_comment_message").isNotNull())
    assert sum(r["reviews"] for r in first) <= reviews.count()
    assert len([r for r in first if r["topic"]]) == 8
