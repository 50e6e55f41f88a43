"""Where the tokens of two tokenizers meet: groups of tokens that cover the same bytes, and links between overlapping tokens.

Neither tokenizer joins characters across a single space between two words, so
a text can be cut there and its parts aligned alone.  Parts are handled as
fragments that join associatively.  A fragment is the open text before its
first sure cut, the closed groups after it, and the open text after its last
cut; joining two fragments closes what lies between them.  A very long
document is cut into byte ranges wherever they fall, tasks turn the ranges
into fragments, and rounds of a tree reduction join them.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from furrow.functions.columns import col
from furrow.session import saved

#: A single space between two characters that are not white space, and the last such space of a text.
CUT, LAST_CUT = re.compile(r"(?<=\S) (?=\S)"), re.compile(r".*(?<=\S)( )(?=\S)", re.DOTALL)
#: How byte-level tokenizers split text before they join bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANGE_BYTES = 1 << 16
JOINED = 16
#: What is aligned at once: this many characters (or one text), and fewer texts than fit beside a pair of ids in 63 bits.
ALIGNED_CHARS, ALIGNED_TEXTS = 1 << 20, 1000
ENCODED_UNITS = 500
ID_BITS = 20
#: A pair that holds at least this share of all links is frequent; there are at most as many such pairs as the share's inverse.
FREQUENT = 1 / 65536

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
PAIRS = "pairs array<struct<pair: long, n: long>>"
SUMMARY = f"n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, {PAIRS}"
FRAGMENT = f"cut boolean, head string, tail string, groups string, valid boolean, counts array<long>, {PAIRS}"


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies print bytes as: printable Latin-1 stands for itself, the rest follows from U+0100."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level(definition: str) -> tiktoken.Encoding:
    """The byte-level tokenizer that a JSON file defines, without its special tokens.

    It joins the pair with the lowest id first, so the ids must follow the
    order of the file's merges; ``ValueError`` if they don't.
    """
    model = json.loads(definition)["model"]
    shown, vocab = byte_alphabet(), model["vocab"]
    merged = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow its merges")
    ids = {*merged, *(vocab[c] for c in shown if c in vocab)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, special_tokens={}, mergeable_ranks={bytes(map(shown.get, t)): i for t, i in vocab.items() if i in ids})


@dataclass
class Closed:
    """Groups of tokens that end where both tokenizers end a token, and their links.  A pair may be listed more than once."""

    groups: str = ""
    counts: np.ndarray = field(default_factory=lambda: np.zeros(4, np.int64))
    pairs: np.ndarray = field(default_factory=lambda: np.zeros((2, 0), np.int64))
    valid: bool = True

    def __add__(self, other: Closed) -> Closed:
        return Closed(";".join(filter(None, (self.groups, other.groups))), self.counts + other.counts,
                      np.concatenate([self.pairs, other.pairs], axis=1), self.valid and other.valid)


class Tokenizers:
    """A byte-level tokenizer (a) and a piece tokenizer (b), and the bytes of their tokens."""

    def __init__(self, byte_tokenizer: str, piece_model: bytes):
        self.a, self.b = byte_level(byte_tokenizer), SentencePieceProcessor(model_proto=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        if any("▁" in p.lstrip("▁") for p in pieces) or max(self.a.n_vocab, len(pieces)) >> ID_BITS:
            raise ValueError("the piece tokenizer joins words, or a vocabulary is too large")
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.length_b = np.array([len(b) for b in self.bytes_b])
        self.length_a = np.zeros(self.a.n_vocab, np.int64)
        for token in self.a.token_byte_values():
            self.length_a[self.a.encode_single_token(token)] = len(token)
        # Every id as text, as it stands inside its group and at the end of its side of the group.
        self.shown_a = np.array([f"{i}{end}" for i in range(self.a.n_vocab) for end in ",|"], object)
        self.shown_b = np.array([f"{i}{end}" for i in range(len(pieces)) for end in ",;"], object)

    def tokens(self, units: list[str]) -> Iterator[tuple[int, tuple[np.ndarray, list[int]] | None]]:
        """The ids of both tokenizers for ``units``, in runs: how many units, and their ids.

        Units are encoded together if the spaces between them are sure cuts.
        None stands for a unit that is empty or that a tokenizer can't give back.
        """
        if len(units) == 1 or all(u and u == u.strip() for u in units):
            text = " " + " ".join(units)
            a, b, whole = self.a.encode_to_numpy(text, disallowed_special=()), self.b.encode(text[1:]), text.encode()
            if units != [""] and self.length_a[a].sum() == len(whole) and b"".join(map(self.bytes_b.__getitem__, b)) == whole:
                yield len(units), (a, b)
                return
            if len(units) == 1:
                yield 1, None
                return
        half = len(units) // 2
        yield from self.tokens(units[:half])
        yield from self.tokens(units[half:])

    def align_units(self, units: list[str]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
        """For each unit its groups as text, its counts and whether it is valid; and the linked pairs of all units in order.

        The units are laid end to end and every byte is marked where a token of
        either kind ends.  Between two marks lies exactly one pair of
        overlapping tokens; where both kinds end, a group ends.
        """
        runs = [run for i in range(0, len(units), ENCODED_UNITS) for run in self.tokens(units[i:i + ENCODED_UNITS])]
        valid = np.repeat([ids is not None for _, ids in runs], [n for n, _ in runs])
        a = np.concatenate([np.zeros(0, np.int64), *(ids[0] for _, ids in runs if ids)]).astype(np.int64)
        b = np.concatenate([np.zeros(0, np.int64), *(ids[1] for _, ids in runs if ids)]).astype(np.int64)
        unit_ends = np.cumsum(np.array([len(u.encode()) + 1 for u in units]) * valid)
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        at_a, at_b = np.zeros(unit_ends[-1] + 1, bool), np.zeros(unit_ends[-1] + 1, bool)
        at_a[ends_a], at_b[ends_b] = True, True
        until_a, until_b, until_group, until_link = (np.cumsum(marks, dtype=np.int32) for marks in (at_a, at_b, at_a & at_b, at_a | at_b))
        group_ends, links = np.flatnonzero(at_a & at_b), np.flatnonzero(at_a | at_b)

        # A group shows its a tokens, then its b tokens: each token moves on by the tokens of the other kind before it.
        last_a, last_b = at_b[ends_a], at_a[ends_b]
        before = np.concatenate([[0], until_b[group_ends]])
        shown = np.empty(len(a) + len(b), object)
        shown[np.arange(len(a)) + before[until_group[ends_a] - last_a]] = self.shown_a[2 * a + last_a]
        shown[np.arange(len(b)) + until_a[group_ends[until_group[ends_b] - last_b]]] = self.shown_b[2 * b + last_b]

        totals = np.stack([until[unit_ends] for until in (until_a, until_b, until_group, until_link)], axis=1).astype(np.int64)
        tokens, shown = [0, *(totals[:, 0] + totals[:, 1]).tolist()], shown.tolist()
        groups = ["".join(shown[i:j])[:-1] for i, j in itertools.pairwise(tokens)]
        pairs = a[until_a[links] - at_a[links]] << ID_BITS | b[until_b[links] - at_b[links]]
        return groups, np.diff(totals, axis=0, prepend=0), valid, pairs

    def align(self, texts: list[str]) -> list[Closed]:
        """Each text's groups and links; units that ``texts`` share are aligned once."""
        if not texts:
            return []
        index: dict[str, int] = {}
        units = [np.array([index.setdefault(u, len(index)) for u in CUT.split(t)]) for t in texts]
        groups, counts, valid, pairs = self.align_units(list(index))

        # The pairs of all units of all texts, then each text's different pairs.
        every = np.concatenate(units)
        links, starts = counts[every, 3], (np.cumsum(counts[:, 3]) - counts[:, 3])[every]
        pair = pairs[np.repeat(starts - np.cumsum(links) + links, links) + np.arange(links.sum())]
        text_of = np.repeat(np.repeat(np.arange(len(texts)), [len(u) for u in units]), links)
        pair, times = np.unique(text_of << 2 * ID_BITS | pair, return_counts=True)
        bounds = np.searchsorted(pair, np.arange(len(texts) + 1) << 2 * ID_BITS)
        pairs = np.stack([pair & (1 << 2 * ID_BITS) - 1, times])
        return [Closed(";".join(map(groups.__getitem__, u.tolist())), counts[u].sum(axis=0), pairs[:, i:j]) if valid[u].all() else Closed(valid=False)
                for u, (i, j) in zip(units, itertools.pairwise(bounds.tolist()))]


@functools.lru_cache(maxsize=1)
def tokenizers_of(byte_tokenizer: str, piece_model: bytes) -> Tokenizers:
    """The tokenizers, kept by a process from task to task."""
    return Tokenizers(byte_tokenizer, piece_model)


@dataclass
class Fragment:
    """Part of a text.  Without a sure cut, ``closed`` is None and all text is ``head``."""

    head: str
    closed: Closed | None = None
    tail: str = ""


def fragment(text: str, tokenizers: Tokenizers) -> Fragment:
    """A byte range's text as a fragment."""
    first = CUT.search(text)
    if not first:
        return Fragment(text)
    last = LAST_CUT.match(text).start(1)
    middle = text[first.end():last]
    return Fragment(text[:first.start()], tokenizers.align([middle])[0] if last > first.start() else Closed(), text[last + 1:])


def join(left: Fragment, right: Fragment, tokenizers: Tokenizers) -> Fragment:
    """The fragment of both texts together; joining is associative."""
    between = CUT.split((left.head if left.closed is None else left.tail) + right.head)
    if left.closed is None and right.closed is None:
        return Fragment(between[0]) if len(between) == 1 else Fragment(between[0], Closed(), between[1])
    head, tail = left.head, right.tail
    if left.closed is None:
        head, *between = between
    if right.closed is None:
        *between, tail = between
    return Fragment(head, sum(tokenizers.align(between), left.closed or Closed()) + (right.closed or Closed()), tail)


def finish(whole: Fragment, tokenizers: Tokenizers) -> Closed:
    """The groups and links of the document that ``whole`` covers."""
    if whole.closed is None:
        return tokenizers.align([whole.head])[0]
    first, last = tokenizers.align([whole.head, whole.tail])
    return first + whole.closed + last


def pair_lists(rows: list[Closed]) -> pa.Array:
    """Each row's pairs and how often it has them."""
    ends = np.cumsum([0, *(r.pairs.shape[1] for r in rows)], dtype=np.int32)
    pairs, times = np.concatenate([np.zeros((2, 0), np.int64), *(r.pairs for r in rows)], axis=1)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "n"]))


def summaries(ids: pa.Array, rows: list[Closed]) -> pa.RecordBatch:
    """One row for each document: its counts, the hash of its groups, its pairs."""
    rows = [r if r.valid else Closed(valid=False) for r in rows]
    counts = np.array([r.counts for r in rows], np.int64).reshape(-1, 4).T
    digests = pa.array([hashlib.sha256(r.groups.encode()).hexdigest() if r.valid else "" for r in rows], pa.string())
    return pa.RecordBatch.from_arrays([ids, *map(pa.array, counts), digests, pair_lists(rows)], ["doc_id", *COUNTS, "groups_sha256", "pairs"])


def portions(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """``texts`` in portions to be aligned at once, each with the place of its first text."""
    start, held, size = 0, [], 0
    for i, text in enumerate(texts):
        text = text.as_py()
        if held and (size + len(text) > ALIGNED_CHARS or len(held) == ALIGNED_TEXTS):
            yield start, held
            start, held, size = i, [], 0
        held.append(text)
        size += len(text)
    yield start, held


def byte_ranges(text: str, size: int) -> Iterator[str]:
    """``text`` in parts of about ``size`` bytes, cut between any two characters."""
    data, start = text.encode(), 0
    while start < len(data):
        end = start + size
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end].decode()
        start = end


def align_documents(docs: DataFrame, byte_tokenizer_file: str, piece_model_file: str, id_col: str = "doc_id", text_col: str = "text",
                    range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align both tokenizers' tokens over every whole text.

    ``byte_tokenizer_file`` defines a byte-level tokenizer (JSON), which gets
    the text after a space; ``piece_model_file`` is a piece model that adds
    the space itself.  The calling process reads both and sends them to the
    tasks.  Returns ``doc_id``, the numbers of tokens (``n_a, n_b``), of groups
    between the bytes where tokens of both end, and of links (pairs of
    overlapping tokens), ``groups_sha256`` over the groups' ids, and ``pairs``:
    how often each pair of ids is linked.  A text that is null or empty, or
    that a tokenizer can't give back, has zeros, an empty hash and no pairs.
    Texts longer than ``range_bytes`` are aligned by several tasks.
    """
    with open(byte_tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_model_file, "rb") as f:
        model = f.read()
    rows = docs.select(col(id_col).alias("doc_id"), F.coalesce(col(text_col), F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    long = F.octet_length("text") > range_bytes

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(definition, model)
        for batch in batches:
            for start, texts in portions(batch.column(1)):
                yield summaries(batch.column(0).slice(start, len(texts)), tokenizers.align(texts))

    short = rows.where(~long).mapInArrow(summarize, f"doc_id {id_type}, {SUMMARY}")
    longest = rows.where(long).agg(F.max(F.octet_length("text"))).first()[0]
    if not longest:
        return short

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column(2)):
                parts = list(byte_ranges(text.as_py(), range_bytes))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array([i] * len(parts))) for c in (0, 1)),
                                                  pa.array(range(len(parts)), pa.int64()), pa.array(parts, pa.string())], ["doc", "doc_id", "at", "text"])

    def to_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(definition, model)
        for batch in batches:
            for start, texts in portions(batch.column(3)):
                yield packed(batch.slice(start, len(texts)).columns[:3], [fragment(t, tokenizers) for t in texts])

    def join_neighbours(table: pa.Table) -> pa.Table:
        tokenizers, table = tokenizers_of(definition, model), table.sort_by("at")
        whole = functools.reduce(lambda a, b: join(a, b, tokenizers), unpacked(table))
        at = pa.array([table["at"][0].as_py() // JOINED], pa.int64())
        return pa.Table.from_batches([packed([table["doc"][:1].combine_chunks(), table["doc_id"][:1].combine_chunks(), at], [whole])])

    def to_summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = tokenizers_of(definition, model)
        for batch in batches:
            for i, whole in enumerate(unpacked(batch)):
                yield summaries(batch.column("doc_id").slice(i, 1), [finish(whole, tokenizers)])

    ranges = rows.where(long).select(F.monotonically_increasing_id().alias("doc"), "doc_id", "text") \
        .mapInArrow(cut, f"doc long, doc_id {id_type}, at long, text string")
    schema = f"doc long, doc_id {id_type}, at long, {FRAGMENT}"
    parts = saved(ranges.repartition("doc", "at").mapInArrow(to_fragments, schema), "fragments")
    left = -(-longest // range_bytes)
    while left > 1:
        parts = parts.groupBy("doc", F.floor(F.col("at") / JOINED)).applyInArrow(join_neighbours, schema)
        left = -(-left // JOINED)
    return short.unionByName(parts.mapInArrow(to_summaries, f"doc_id {id_type}, {SUMMARY}"))


def packed(keys: list[pa.Array], fragments: list[Fragment]) -> pa.RecordBatch:
    """Fragments as rows."""
    closed = [f.closed or Closed() for f in fragments]
    texts = [pa.array(v, pa.string()) for v in ([f.head for f in fragments], [f.tail for f in fragments], [c.groups for c in closed])]
    columns = [pa.array([f.closed is not None for f in fragments], pa.bool_()), *texts, pa.array([c.valid for c in closed], pa.bool_()),
               pa.array([c.counts.tolist() for c in closed], pa.list_(pa.int64())), pair_lists(closed)]
    return pa.RecordBatch.from_arrays([*keys, *columns], ["doc", "doc_id", "at", "cut", "head", "tail", "groups", "valid", "counts", "pairs"])


def unpacked(rows: pa.Table | pa.RecordBatch) -> Iterator[Fragment]:
    """The fragments in the rows that :func:`packed` made."""
    for r in rows.select(["cut", "head", "tail", "groups", "valid", "counts", "pairs"]).to_pylist():
        pairs = np.array([(p["pair"], p["n"]) for p in r["pairs"]], np.int64).reshape(-1, 2).T
        yield Fragment(r["head"], Closed(r["groups"], np.array(r["counts"]), pairs, r["valid"]) if r["cut"] else None, r["tail"])


def link_strength(aligned: DataFrame, row_col: str) -> DataFrame:
    """How common each document's links are: ``n_best, count_sum`` for every ``row_col`` of ``aligned`` that has links.

    A pair's count is the number of links that hold it in all documents.
    ``count_sum`` adds up the counts of a document's links; ``n_best`` counts
    the links whose pair is the most common one of its second id.

    Frequent pairs, of which there are at most 65,536, are sent to the links;
    only links of other pairs travel to their counts, so no task gets a
    pair that most documents share.
    """
    links = aligned.select(row_col, F.inline("pairs"))
    counts = saved(links.groupBy("pair").agg(F.sum("n").alias("count")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << ID_BITS) - 1))
    highest = counts.groupBy(second.alias("b")).agg(F.max("count").alias("highest"))
    scored = saved(counts.join(highest, second == F.col("b")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best")), "pair-scores")
    least = (counts.agg(F.sum("count")).first()[0] or 0) * FREQUENT
    frequent = F.broadcast(scored.where(F.col("count") >= least))
    near = links.join(frequent, "pair")
    far = links.join(frequent.select("pair"), "pair", "left_anti").join(scored.where(F.col("count") < least), "pair")
    sums = [F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("count")).alias("count_sum")]
    return near.groupBy(row_col).agg(*sums).unionByName(far.groupBy(row_col).agg(*sums)) \
        .groupBy(row_col).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
