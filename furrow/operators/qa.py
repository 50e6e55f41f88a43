"""Reading-comprehension data: flattening nested QA sets and scoring answers."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from furrow.functions.ordinal import with_prefix_sum
from furrow.functions.text import basic_words
from furrow.operators.text import TEXTS_AT_ONCE
from furrow.operators.wordpiece import PieceCutter

ASCII_PUNCTUATION = r"[!-/:-@\[-`{-~]"


def flatten_questions(articles: DataFrame) -> DataFrame:
    """One row per question: ``(qa_id, title, context, question, is_impossible, answers)``;
    a null ``is_impossible`` reads as false."""
    paras = articles.select("title", F.explode("paragraphs").alias("_p"))
    qs = paras.select("title", F.col("_p.context").alias("context"), F.explode("_p.qas").alias("_q"))
    return qs.select(
        F.col("_q.id").alias("qa_id"), "title", "context", F.col("_q.question").alias("question"),
        F.coalesce(F.col("_q.is_impossible"), F.lit(False)).alias("is_impossible"),
        F.col("_q.answers").alias("answers"))


def qa_examples(articles: DataFrame) -> DataFrame:
    """Training examples with the first answer's text and 0-based start.

    Answerable examples whose context does not hold the answer text at the
    given character offset are dropped; impossible ones get ``''`` and -1.
    An article delivered twice gives its questions once.
    """
    q = flatten_questions(articles)
    first = F.try_element_at(F.col("answers"), F.lit(1))
    text = first["text"]
    start = first["answer_start"]
    found = F.col("context").substr(start + 1, F.length(text)) == text
    keep = F.col("is_impossible") | F.coalesce(found & (start >= 0), F.lit(False))
    return q.where(keep).dropDuplicates(["qa_id"]).select(
        "qa_id", "title", "context", "question", "is_impossible",
        F.when(F.col("is_impossible"), F.lit("")).otherwise(text).alias("answer_text"),
        F.when(F.col("is_impossible"), F.lit(-1)).otherwise(start).cast("int").alias("answer_start"))


def normalize_answer(text: Column) -> Column:
    """Lower-case, drop ASCII punctuation and the articles a/an/the, collapse white space."""
    t = F.regexp_replace(F.lower(text), ASCII_PUNCTUATION, "")
    t = F.regexp_replace(t, r"(?U)\b(a|an|the)\b", " ")
    return F.trim(F.regexp_replace(t, r"(?U)\s+", " "))


def _tokens(normalized: Column) -> Column:
    return F.filter(F.split(normalized, " "), lambda w: w != "")


def token_f1(pred: Column, gold: Column) -> Column:
    """Multiset token F1 of two token arrays; empty against empty is 1, empty against non-empty 0."""
    common = F.aggregate(F.array_distinct(pred), F.lit(0), lambda acc, t: acc + F.least(
        F.size(F.filter(pred, lambda x: x == t)), F.size(F.filter(gold, lambda x: x == t))))
    p = common / F.size(pred)
    r = common / F.size(gold)
    either_empty = (F.size(pred) == 0) | (F.size(gold) == 0)
    return F.when(either_empty, F.when(F.size(pred) == F.size(gold), 1.0).otherwise(0.0)) \
        .when(common == 0, 0.0).otherwise(2 * p * r / (p + r))


def score_predictions(articles: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per question: best exact match and token F1 over its gold answers (v2: impossible → gold '')."""
    q = flatten_questions(articles)
    golds = F.when(F.col("is_impossible") | (F.size("answers") == 0), F.array(F.lit(""))) \
        .otherwise(F.transform("answers", lambda a: a["text"]))
    with_pred = q.select("qa_id", golds.alias("_golds")).join(
        predictions.select("qa_id", "prediction", "no_answer_prob"), "qa_id", "left") \
        .withColumn("_pred", normalize_answer(F.coalesce("prediction", F.lit(""))))
    per_gold = with_pred.select("qa_id", "_pred", "prediction", "no_answer_prob", F.explode("_golds").alias("_gold")) \
        .withColumn("_gold", normalize_answer(F.col("_gold")))
    scored = per_gold.withColumn("_em", (F.col("_pred") == F.col("_gold")).cast("double")) \
        .withColumn("_f1", token_f1(_tokens(F.col("_pred")), _tokens(F.col("_gold"))))
    return scored.groupBy("qa_id").agg(F.max("_em").alias("exact"), F.max("_f1").alias("f1"),
                                       F.first("no_answer_prob").alias("no_answer_prob"),
                                       F.max((F.col("_gold") != "").cast("int")).alias("has_answer"),
                                       F.first((F.coalesce("prediction", F.lit("")) != "").cast("int")).alias("answered"))


def qa_scores(articles: DataFrame, predictions: DataFrame) -> DataFrame:
    """One row: mean exact match and F1 times 100 over all questions, and the question count."""
    per_q = score_predictions(articles, predictions)
    return per_q.agg((100 * F.avg("exact")).alias("exact"), (100 * F.avg("f1")).alias("f1"),
                     F.count(F.lit(1)).alias("n_questions"))


def best_no_answer_threshold(articles: DataFrame, predictions: DataFrame) -> DataFrame:
    """The no-answer probability threshold that maximizes exact match.

    Starting from the score of answering nothing (the unanswerable count),
    questions are visited by rising no-answer probability; each adds its
    exact match if answerable, else -1 when a non-empty answer was given.
    The first strict maximum of the running score wins (threshold 0 if
    none beats the start).  Questions without a prediction are skipped.
    """
    per_q = score_predictions(articles, predictions).where(F.col("no_answer_prob").isNotNull())
    n_no_ans = per_q.agg(F.count_if(F.col("has_answer") == 0).alias("n"), F.count(F.lit(1)).alias("t")).first()
    diff = F.when(F.col("has_answer") == 1, F.col("exact")).otherwise(-F.col("answered").cast("double"))
    run = with_prefix_sum(per_q, [F.col("no_answer_prob"), F.col("qa_id")], diff, "_run")
    best = run.orderBy(F.col("_run").desc(), F.col("no_answer_prob"), F.col("qa_id")).select("_run", "no_answer_prob").first()
    start = float(n_no_ans["n"] or 0)
    total = n_no_ans["t"] or 0
    if best is None or best["_run"] + start <= start:
        score, thresh = start, 0.0
    else:
        score, thresh = best["_run"] + start, best["no_answer_prob"]
    return articles.sparkSession.createDataFrame(
        [(100.0 * score / total if total else None, float(thresh), total)],
        "best_exact double, best_threshold double, n_questions bigint")


# ---------------------------------------------------------------- training windows

def _word_starts(text: str) -> list[tuple[int, str]]:
    """The space-separated words of ``text`` with their 0-based start offsets."""
    found, start = [], 0
    for word in text.split(" "):
        if word:
            found.append((start, word))
        start += len(word) + 1
    return found


def examples_in_pieces(examples: DataFrame, pieces: list[str]) -> DataFrame:
    """``(qa_id, doc_ids, query_ids, tok_start, tok_end)``: context and question as piece numbers, and the answer's first and last piece.

    The answer's pieces are those of the context's words that hold its first
    and last character.  Both places are -1 if the question has no answer.
    Examples whose context or question has no words are left out.
    """
    cutter = PieceCutter(pieces)

    def cut(context: str | None, question: str | None, answer: str | None, start: int, impossible: bool) -> tuple[list[int], list[int], int, int]:
        words = _word_starts(context or "")
        # ends[i]: how many pieces the words up to the i-th have
        ids, ends = [], [0]
        for _, word in words:
            for part in basic_words(word):
                ids += cutter[part]
            ends.append(len(ids))
        first = last = -1
        if not impossible and words:
            at = lambda character: bisect_right(words, character, key=lambda w: w[0])
            a, b = at(start), at(start + len(answer) - 1)
            first = ends[a - 1] if a and ends[a] > ends[a - 1] else -1
            last = ends[b] - 1 if b and ends[b] > ends[b - 1] else len(ids)
        return ids, [i for word in basic_words(question) or [] for i in cutter[word]], first, last

    def cut_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(start, TEXTS_AT_ONCE)
                found = zip(*(cut(*row) for row in zip(*(c.to_pylist() for c in some.columns[1:]))))
                kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([some.column(0), *(pa.array(x, kind) for x, kind in zip(found, kinds))], ["qa_id", "doc_ids", "query_ids", "tok_start", "tok_end"])

    rows = examples.where(F.col("qa_id").isNotNull()).select("qa_id", "context", "question", "answer_text", "answer_start", "is_impossible")
    return rows.mapInArrow(cut_all, "qa_id string, doc_ids array<bigint>, query_ids array<bigint>, tok_start int, tok_end bigint") \
        .where((F.size("doc_ids") > 0) & (F.size("query_ids") > 0))


def window_spans(n_tokens: Column, max_len: Column, stride: int) -> Column:
    """Start and length of each strided window over ``n_tokens`` document tokens."""
    last = F.greatest(F.ceil((n_tokens - max_len) / F.lit(stride)).cast("int"), F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda k: F.struct(
        (k * stride).alias("start"), F.least(max_len, n_tokens - k * stride).alias("length")))


def training_windows(examples: DataFrame, max_seq: int = 384, stride: int = 128, max_query: int = 64,
                     cls_id: int = 2, sep_id: int = 3) -> DataFrame:
    """Strided windows over tokenized contexts with the answer's token span marked.

    ``examples`` has ``qa_id``, ``query_ids`` (array), ``doc_ids`` (array of
    document piece ids), ``tok_start`` / ``tok_end`` (answer piece span, -1
    when impossible).  Each window holds ``[CLS] query [SEP] doc-part [SEP]``;
    ``start_position``/``end_position`` point into it, or 0 when the answer is
    outside the window or the question has none.  ``max_context`` flags the
    window tokens for which this window gives the most surrounding context
    (``min(left, right) + 0.01 * length``) among the windows holding them.
    """
    q = F.slice("query_ids", 1, max_query)
    room = F.lit(max_seq) - F.size(q) - 3
    spans = window_spans(F.size("doc_ids"), room, stride)
    per = examples.withColumn("_q", q).withColumn("_spans", spans)
    windows = per.select("*", F.posexplode("_spans").alias("window_no", "_w"))
    start, length = F.col("_w.start"), F.col("_w.length")
    doc_part = F.slice("doc_ids", start + 1, length)
    offset = F.size("_q") + 2
    inside = (F.col("tok_start") >= start) & (F.col("tok_end") < start + length) & (F.col("tok_start") >= 0)

    def score(span, p):
        return F.least(p - span["start"], span["start"] + span["length"] - 1 - p) + 0.01 * span["length"]

    best_for = F.transform(F.sequence(start, start + length - 1), lambda p: F.aggregate(
        F.filter("_spans", lambda s: (s["start"] <= p) & (p < s["start"] + s["length"])),
        F.lit(-1.0), lambda acc, s: F.greatest(acc, score(s, p))) <= score(F.col("_w"), p))
    return windows.select(
        "qa_id", "window_no",
        F.concat(F.array(F.lit(cls_id).cast("bigint")), F.col("_q").cast("array<bigint>"),
                 F.array(F.lit(sep_id).cast("bigint")), doc_part.cast("array<bigint>"),
                 F.array(F.lit(sep_id).cast("bigint"))).alias("input_ids"),
        F.concat(F.array_repeat(F.lit(0), F.size("_q") + 2), F.array_repeat(F.lit(1), length + 1)).alias("segment_ids"),
        best_for.alias("max_context"),
        F.when(inside, F.col("tok_start") - start + offset).otherwise(0).alias("start_position"),
        F.when(inside, F.col("tok_end") - start + offset).otherwise(0).alias("end_position"),
    )


# ---------------------------------------------------------------- answers from span scores

def answer_spans(windows: DataFrame, best: int = 20, max_words: int = 30) -> DataFrame:
    """Candidate spans ``(qa_id, first, last, score)`` of every context window; places count the context's words from 0.

    A span joins one of the window's ``best`` start scores to one of its
    ``best`` end scores.  Element 0, "no answer", competes for these places but starts or ends no span.
    """
    def highest(scores: str) -> Column:
        ranked = F.array_sort(F.filter(F.transform(scores, lambda s, p: F.struct(
            (-s.cast("double")).alias("cost"), p.alias("p"))), lambda x: x["cost"].isNotNull()))
        return F.filter(F.slice(ranked, 1, best), lambda x: x["p"] > 0)

    starts = windows.select("qa_id", "first_word", "is_best_window", highest("end_scores").alias("_ends"),
                            F.explode(highest("start_scores")).alias("_s")).where(F.get("is_best_window", F.col("_s.p")))
    spans = starts.select("qa_id", "first_word", "_s", F.explode("_ends").alias("_e")) \
        .where((F.col("_e.p") >= F.col("_s.p")) & (F.col("_e.p") < F.col("_s.p") + max_words))
    place = lambda p: F.col("first_word") + p - 1
    return spans.select("qa_id", place(F.col("_s.p")).alias("first"), place(F.col("_e.p")).alias("last"),
                        (-F.col("_s.cost") - F.col("_e.cost")).alias("score"))


def best_answers(articles: DataFrame, windows: DataFrame, keep: int = 20) -> DataFrame:
    """The ``keep`` best answer texts of every question with their probabilities, ``''`` standing for no answer.

    ``''`` scores the lowest "no answer" score of the question's windows and
    is kept even beyond ``keep``.  ``is_answer`` marks it if it outscores all
    texts, else the best text.  Questions without windows or texts have no rows.
    """
    contexts = flatten_questions(articles).dropDuplicates(["qa_id"]) \
        .select("qa_id", F.filter(F.split("context", r"(?U)\s+"), lambda w: w != "").alias("_words"))
    # Words are looked up only for the distinct spans of a question.
    spans = answer_spans(windows).groupBy("qa_id", "first", "last").agg(F.max("score").alias("score"))
    texts = spans.join(contexts, "qa_id").where((F.col("first") >= 0) & (F.col("last") < F.size("_words"))).select(
        "qa_id", F.array_join(F.slice("_words", F.col("first") + 1, F.col("last") - F.col("first") + 1), " ").alias("text"), "score")
    nothing = F.get("start_scores", F.lit(0)).cast("double") + F.get("end_scores", F.lit(0)).cast("double")
    none = windows.groupBy("qa_id").agg(F.min(nothing).alias("score")).where("score is not null").join(contexts, "qa_id", "left_semi")
    every = texts.groupBy("qa_id", "text").agg(F.max("score").alias("score")).unionByName(none.select("qa_id", F.lit("").alias("text"), "score"))

    # A question has few windows, each with at most best * best spans, so its texts fit one task.
    question = Window.partitionBy("qa_id")
    kept = every.withColumn("rank", F.row_number().over(question.orderBy(F.desc("score"), "text"))).where((F.col("rank") <= keep) | (F.col("text") == "")) \
        .withColumn("rank", F.row_number().over(question.orderBy("rank")))
    some, no_answer = F.col("text") != "", F.max(F.when(F.col("text") == "", F.col("score"))).over(question)
    best_text = F.max(F.when(some, F.col("score"))).over(question)
    first_text = F.min(F.when(some, F.col("rank"))).over(question)
    likelihood = F.exp(F.col("score") - F.max("score").over(question))
    scored = kept.select("*", likelihood.alias("_l"), F.coalesce(no_answer > best_text, best_text.isNull()).alias("_none"), first_text.alias("_first"))
    return scored.select("qa_id", "rank", "text", "score", (F.col("_l") / F.sum("_l").over(question)).alias("probability"),
                         F.when(F.col("_none"), ~some).otherwise(F.col("rank") == F.col("_first")).alias("is_answer"))


def final_answers(best: DataFrame) -> DataFrame:
    """``(qa_id, answer, no_answer_margin)``: the marked text, and by how much "no answer" outscores the best text."""
    some = F.col("text") != ""
    return best.groupBy("qa_id").agg(
        F.max(F.when(F.col("is_answer"), F.col("text"))).alias("answer"),
        (F.max(F.when(~some, F.col("score"))) - F.max(F.when(some, F.col("score")))).alias("no_answer_margin"))
