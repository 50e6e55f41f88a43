"""Jobs over the reading-comprehension set and a model's answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.operators import qa
from furrow.plans.documents import given_pieces
from furrow.session import scratch_path
from furrow.sources.tables import read_table


def qa_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """One training example per question with its first answer's text and start offset."""
    return qa.qa_examples(read_table(spark, data_dir, "qa_articles"))


def eval_qa(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact match and token F1 of predicted answers against all gold answers (v2 style)."""
    return qa.qa_scores(read_table(spark, data_dir, "qa_articles"), read_table(spark, data_dir, "qa_predictions"))


def eval_best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The no-answer probability threshold with the best exact match."""
    return qa.best_no_answer_threshold(read_table(spark, data_dir, "qa_articles"),
                                       read_table(spark, data_dir, "qa_predictions"))


def qa_training_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """QA examples tokenized with the given piece vocabulary, cut into 384-piece
    windows with stride 128, answer piece spans marked."""
    examples = qa.qa_examples(read_table(spark, data_dir, "qa_articles"))
    given = given_pieces(spark, data_dir)
    ready = qa.examples_in_pieces(examples, given)
    return qa.training_windows(ready, 384, 128, 64, given.index("[CLS]"), given.index("[SEP]"))


def qa_n_best(spark: SparkSession, data_dir: str, answers_path: str | None = None) -> DataFrame:
    """Each question's best answer texts from a reader model's word scores.

    The final answers, with the margin of "no answer", are written to
    ``answers_path``, by default a fresh folder below the checkpoint folder.
    """
    path = scratch_path(spark, "best-answers")
    best = qa.best_answers(read_table(spark, data_dir, "qa_articles"), read_table(spark, data_dir, "qa_span_scores"))
    best.write.parquet(path)
    best = spark.read.schema(best.schema).parquet(path)
    qa.final_answers(best).write.parquet(answers_path or scratch_path(spark, "final-answers"))
    return best
