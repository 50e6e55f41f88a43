from furrow.operators.subwords import decode, encode, learn_subword_vocabulary, word_counts


def test_known_encoding_and_round_trip(spark):
    # a made-up vocabulary without reserved ids shifted in: ids are the positions 2.. after <pad>, <EOS>
    vocab = spark.createDataFrame([("<pad>", 0), ("<EOS>", 1), ("123_", 2), ("test", 3), ("ing_", 4)],
                                  "token string, id bigint")
    df = spark.createDataFrame([(1, "testing 123")], "k int, text string")
    ids = encode(df, "k", "text", vocab, eos=False).first()["ids"]
    assert list(ids) == [3, 4, 2]
    back = decode(spark.createDataFrame([(1, ids)], "k int, ids array<bigint>"), "k", "ids", vocab).first()["text"]
    assert back == "testing 123"


def test_learned_vocabulary_round_trips(spark, sf_small):
    segs = spark.read.parquet(sf_small + "/translations.parquet").limit(200)
    counts = word_counts(segs, ["reference"])
    vocab = learn_subword_vocabulary(counts, target_size=300, threshold=50, rounds=2)
    enc = encode(segs, "segment_id", "reference", vocab, eos=False)
    dec = {r.segment_id: r.text for r in decode(enc, "segment_id", "ids", vocab).collect()}
    src = {r.segment_id: r.reference for r in segs.collect()}
    assert all(dec[k] == " ".join(v.split(" ")) for k, v in src.items() if k in dec)
    assert len(dec) == len(src)
