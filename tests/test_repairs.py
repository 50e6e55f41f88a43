"""Small rows with known answers for boxes, detection metrics, questions and text repairs."""

from pyspark.sql import functions as F

from furrow.operators import batching, qa, subwords
from furrow.operators.detection_eval import evaluate_detections

BOX = "source_id string, model_version string, label long, det_id long, score float, ymin float, xmin float, ymax float, xmax float"
TRUTH = "source_id string, label long, ann_id long, is_crowd long, area float, height long, width long, " \
        "ymin float, xmin float, ymax float, xmax float"


def test_false_alarms_on_images_without_truths_lower_precision(spark):
    truth = spark.createDataFrame([("i", 1, 7, 0, 2500.0, 100, 100, 0.0, 0.0, 0.5, 0.5)], TRUTH)
    right = ("i", "m", 1, 1, 0.5, 0.0, 0.0, 0.5, 0.5)
    alarm = ("empty", "m", 1, 2, 0.9, 0.0, 0.0, 0.5, 0.5)
    assert evaluate_detections(spark.createDataFrame([right], BOX), truth).first().ap50 == 1.0
    assert abs(evaluate_detections(spark.createDataFrame([right, alarm], BOX), truth).first().ap50 - 0.5) < 1e-9


def test_repeated_articles_give_each_question_once(spark):
    schema = "title string, paragraphs array<struct<context:string,qas:array<struct<id:string,question:string," \
             "is_impossible:boolean,answers:array<struct<text:string,answer_start:int>>>>>>"
    article = ("t", [("red fox", [("q1", "who?", False, [("fox", 4)])])])
    assert qa.qa_examples(spark.createDataFrame([article, article], schema)).count() == 1


def test_bucket_boundaries():
    assert batching.bucket_boundaries(30) == [8, 9, 10, 11, 12, 13, 14, 15, 16, 17, 18, 19, 20, 22, 24, 26, 28]
    assert batching.bucket_boundaries(8) == []


def test_pieces_are_worth_what_longer_ones_leave(spark):
    counts = spark.createDataFrame([("ab", 10), ("abc", 7), ("abcd", 6), ("abx", 1)], "token string, count bigint")
    run = subwords._choose_pieces(3)
    found = counts.groupBy(F.substring("token", 1, 2)).applyInPandas(run, "token string, count bigint")
    # abcd takes 6 of abc's 7, which is then too rare, and leaves 4 of ab's 10; all 10 are taken from the letter a.
    assert {r.token: r["count"] for r in found.collect()} == {"abcd": 6, "ab": 4, "a": -10}
