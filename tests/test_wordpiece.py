from pyspark.sql import functions as F


def test_pack_stream_windows(spark):
    from furrow.operators.sequences import pack_stream

    # made-up token ids for three documents
    docs = spark.createDataFrame([(1, [10, 11, 12]), (2, [20]), (3, [30, 31, 32, 33])], "doc_id bigint, ids array<bigint>")
    out = {r.window: (list(r.inputs), list(r.targets)) for r in pack_stream(docs, "doc_id", "ids", 0, 4).collect()}
    stream = [10, 11, 12, 0, 20, 0, 30, 31, 32, 33, 0]
    assert out == {w: (stream[w * 4:w * 4 + 4], stream[w * 4 + 1:w * 4 + 5]) for w in range((len(stream) - 1) // 4)}


def test_mask_sequence_counts(spark):
    from furrow.operators.sequences import mask_sequence
    from pyspark.sql import functions as F

    # made-up sequences; 1 and 2 play the special ids
    seqs = spark.createDataFrame([(i, [1] + list(range(100, 100 + n)) + [2]) for i, n in enumerate([3, 40, 200])],
                                 "k bigint, ids array<bigint>")
    rows = mask_sequence(seqs, F.col("k"), "ids", [1, 2], 4, 1000, seed=0).collect()
    for r in rows:
        n = len(r.ids)
        assert len(r.masked_positions) == min(20, max(1, round(0.15 * n)))
        assert all(r.ids[p] not in (1, 2) for p in r.masked_positions)
        assert list(r.masked_labels) == [r.ids[p] for p in r.masked_positions]
        changed = [i for i in range(n) if r.ids[i] != r.masked_ids[i]]
        assert set(changed) <= set(r.masked_positions)


def test_mask_spans_reach_goal_without_overlap(spark):
    from furrow.operators.sequences import mask_spans
    from pyspark.sql import functions as F

    # made-up id sequences of several lengths
    seqs = spark.createDataFrame([(i, list(range(100, 100 + n))) for i, n in enumerate([1, 7, 40, 128])],
                                 "k bigint, ids array<bigint>")
    for r in mask_spans(seqs, F.col("k"), "ids", 4, seed=0).collect():
        goal = round(0.15 * len(r.ids))
        pos = list(r.span_positions)
        assert pos == sorted(set(pos)) and len(pos) == goal and all(0 <= p < len(r.ids) for p in pos)
        assert [i for i, (a, b) in enumerate(zip(r.ids, r.span_masked_ids)) if a != b] == pos


def test_hashed_unit_is_the_draw_of_the_column_function(spark):
    from furrow.functions.hashing import md5_unit
    from furrow.operators.sequences import hashed_unit

    rows = spark.createDataFrame([(f"0:é{i}:how",) for i in range(50)], "t string").select("t", md5_unit(F.col("t")).alias("u")).collect()
    assert all(hashed_unit(r.t) == r.u for r in rows)


def test_masking_keeps_missing_and_empty_sequences(spark):
    from furrow.operators.sequences import mask_sequence, mask_spans

    seqs = spark.createDataFrame([("a", None), ("b", []), ("c", [7] * 20)], "k string, ids array<int>").coalesce(1)
    for masked, places, ids in ((mask_sequence(seqs, F.col("k"), "ids", [1], 4, 1000, seed=0), "masked_positions", "masked_ids"),
                                (mask_spans(seqs, F.col("k"), "ids", 4, seed=0), "span_positions", "span_masked_ids")):
        found = {r.k: (r[places], r[ids]) for r in masked.collect()}
        assert found["a"] == ([], None) and found["b"] == ([], []) and len(found["c"][0]) == 3 and len(found["c"][1]) == 20
