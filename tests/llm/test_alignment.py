"""Token alignment against a plain pairwise comparison, and the joining of fragments."""

import hashlib
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from furrow.llm import alignment
from furrow.llm.jobs import align_tokenizers, tokenizer_file
from tests.llm import plain

BYTE, PIECE = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
TEXTS = ["", " ", "word", "two words", "  spaces  inside \n\n and\tout  ", "naïve café – 東京 🙂 don't re-do", "marks ▁ of the pieces", "<|endoftext|> and <s> are text",
         " no-break space   x", "a\0b c", "1234567 8,9.10", "x" * 300, "the same the same the same", "one end ", " one start"]


@pytest.fixture(scope="module")
def both():
    with open(BYTE, encoding="utf-8") as f, open(PIECE, "rb") as g:
        return alignment.Tokenizers(f.read(), g.read())


@pytest.fixture(scope="module")
def tokens():
    """Both token sequences of a text as (id, bytes), straight from the tokenizers' libraries; empty if the text is not given back."""
    a, b, shown = Tokenizer.from_file(BYTE), SentencePieceProcessor(model_file=PIECE), alignment.byte_alphabet()
    a.encode_special_tokens = True
    piece = lambda i: bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def encode(text):
        found = ([(i, bytes(shown[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, piece(i)) for i in b.encode(text)])
        return found if text and all(b"".join(t[1] for t in side) == (" " + text).encode() for side in found) else ([], [])

    return encode


def listed(closed):
    return (closed.valid, closed.groups, closed.counts.tolist(), sum((Counter({p: n}) for p, n in closed.pairs.T.tolist()), Counter()))


def test_alignment_equals_pairwise_comparison(both, tokens):
    for text, found in zip(TEXTS, both.align(TEXTS)):
        a, b = tokens(text)
        groups, links = plain.aligned(a, b)
        assert found.valid == bool(a)
        if a:
            assert listed(found) == (True, groups, [len(a), len(b), groups.count(";") + 1, len(links)], Counter(x << alignment.ID_BITS | y for x, y in links))


def test_fragments_join_to_the_whole_wherever_they_are_cut(both):
    draw = random.Random(5)
    for text in [t for t in TEXTS if t] + [" ".join(TEXTS[2:6])]:
        whole = listed(both.align([text])[0])
        for _ in range(12):
            cuts = sorted(draw.choices(range(len(text) + 1), k=3))
            parts = [alignment.fragment(text[i:j], both) for i, j in zip([0, *cuts], [*cuts, len(text)])]
            join = lambda x, y: alignment.join(x, y, both)
            left = join(join(join(parts[0], parts[1]), parts[2]), parts[3])
            right = join(parts[0], join(parts[1], join(parts[2], parts[3])))
            found = [listed(alignment.finish(f, both)) for f in (left, right)]
            assert found[0] == found[1] and (found[0] == whole or not whole[0] and not found[0][0])


def test_long_texts_are_aligned_in_ranges(spark):
    rows = [(i, t and t * n) for i, (t, n) in enumerate([(TEXTS[5] + " ", 40), ("東京", 400), ("short", 1), (None, 1), ("the end ", 100), ("the end ", 100)])]
    docs = spark.createDataFrame(rows, "n int, body string").withColumnRenamed("n", "pairs")
    whole = alignment.align_documents(docs, BYTE, PIECE, "pairs", "body").drop("pairs")
    parts = alignment.align_documents(docs, BYTE, PIECE, "pairs", "body", range_bytes=37).drop("pairs")
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))
    assert whole.count() == len(rows)


def test_job_counts_links_over_all_documents(spark, tables, tokens):
    found = {r.doc_id: tuple(r)[1:] for r in align_tokenizers(spark, tables).collect()}
    docs = {r.doc_id: plain_links(tokens, r.text or "") for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()}
    common = Counter()
    for _, links, _ in docs.values():
        common.update(links)
    highest = Counter()
    for (_, b), n in common.items():
        highest[b] = max(highest[b], n)
    assert found == {i: (*counts, sum(n for p, n in links.items() if common[p] == highest[p[1]]), sum(n * common[p] for p, n in links.items()), digest)
                     for i, (counts, links, digest) in docs.items()}


def plain_links(tokens, text):
    """Counts, links and digest of one text, by walking both sequences side by side."""
    a, b = tokens(text)
    links, groups, i, j, at_a, at_b, own = Counter(), [], 0, 0, 0, 0, ([], [])
    while i < len(a):
        links[a[i][0], b[j][0]] += 1
        end_a, end_b = at_a + len(a[i][1]), at_b + len(b[j][1])
        if end_a <= end_b:
            own[0].append(str(a[i][0]))
            i, at_a = i + 1, end_a
        if end_b <= end_a:
            own[1].append(str(b[j][0]))
            j, at_b = j + 1, end_b
        if end_a == end_b:
            groups.append("|".join(map(",".join, own)))
            own = ([], [])
    digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
    return (len(a), len(b), len(groups), sum(links.values())), links, digest
