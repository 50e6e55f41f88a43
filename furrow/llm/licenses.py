"""License notices: ordered signature rules over normalised words.

A text is reduced to lower-case words joined by single blanks.  A license's
rules run only if all words of one of its names occur.  Where detections overlap, one that lies inside another of the same or a higher
priority is dropped.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from pyspark.sql import functions as F

#: Phrases whose every place is reported, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def _creative_commons(*parts: str) -> str:
    """Every way to write a Creative Commons license of the given parts."""
    written = {"by": ["by", "attribution"], "nc": ["nc", "noncommercial", "non commercial"], "sa": ["sa", "sharealike", "share alike"],
               "nd": ["nd", *[f"no{gap}{end}" for gap in ("", " ") for end in ("deriv", "derivs", "derivative", "derivatives")]]}
    return "|".join(" ".join(words) for words in itertools.product(("cc", "creative commons"), *[written[p] for p in parts]))


# Names of each license as normalised words, in three groups with "|" between names: those that nothing else is called,
# short names and ordinary words, and names of programs.  A version and the word license may follow each.
LICENSES = {
    "0bsd": ("0bsd|bsd zero clause|zero clause bsd", "", ""),
    "afl": ("academic free license", "afl", ""),
    "agpl": ("affero general public license|agpl|agplv3", "", ""),
    "apache": ("", "apache|apache software|apache2", ""),
    "apsl": ("apple public source license", "apsl", ""),
    "artistic": ("artistic license", "", "artistic"),
    "bsd-2-clause": ("bsd 2 clause|2 clause bsd", "simplified bsd", "freebsd"),
    "bsd-3-clause": ("bsd 3 clause|3 clause bsd", "new bsd|modified bsd|revised bsd", ""),
    "bsd-4-clause": ("bsd 4 clause|4 clause bsd", "original bsd", ""),
    "bsl": ("boost software license", "bsl", ""),
    "busl": ("business source license", "busl", ""),
    "cc-by": (_creative_commons("by"), "", ""),
    "cc-by-nc": (_creative_commons("by", "nc"), "", ""),
    "cc-by-nc-nd": (_creative_commons("by", "nc", "nd"), "", ""),
    "cc-by-nc-sa": (_creative_commons("by", "nc", "sa"), "", ""),
    "cc-by-nd": (_creative_commons("by", "nd"), "", ""),
    "cc-by-sa": (_creative_commons("by", "sa"), "", ""),
    "cc0": ("cc0|creative commons zero", "", ""),
    "cddl": ("common development and distribution license|cddl", "", ""),
    "cecill": ("cecill|cecill b|cecill c", "", ""),
    "cpl": ("common public license", "cpl", ""),
    "ecl": ("educational community license", "ecl", ""),
    "epl": ("eclipse public license", "epl", ""),
    "eupl": ("european union public license", "eupl", ""),
    "gfdl": ("free documentation license|gfdl", "", ""),
    "gpl": ("general public license|gnu gpl|gplv1|gplv2|gplv3|gpl 1 0|gpl 2 0|gpl 3 0", "gpl", ""),
    "isc": ("isc license", "isc", ""),
    "lgpl": ("lesser general public license|library general public license|lgpl|lgplv2|lgplv3", "", ""),
    "lppl": ("latex project public license", "lppl", ""),
    "mit": ("", "mit|expat", "x11"),
    "mpl": ("mozilla public license|mplv2|mpl 1 1|mpl 2 0", "mpl", ""),
    "ms-pl": ("microsoft public license", "ms pl", ""),
    "ms-rl": ("microsoft reciprocal license", "ms rl", ""),
    "ncsa": ("ncsa open source license|university of illinois ncsa open source license", "", "ncsa|university of illinois ncsa"),
    "odbl": ("open database license|open data commons open database license", "odbl", ""),
    "ofl": ("open font license|sil open font license", "ofl", ""),
    "osl": ("open software license", "osl", ""),
    "php": ("", "", "php"),
    "postgresql": ("", "", "postgresql"),
    "psf": ("python software foundation license", "psf", "python"),
    "sspl": ("server side public license", "sspl", ""),
    "unlicense": ("unlicense", "", ""),
    "vim": ("", "", "vim"),
    "wtfpl": ("wtfpl", "", ""),
    "zlib": ("zlib libpng license", "", "zlib"),
    "zpl": ("zope public license", "zpl", ""),
}

_UNDER = "(?: the)?(?: terms(?: and conditions)? of)?(?: the)?"
# Sentence forms around a license name, by falling priority, with the confidence of a match
# and the number of name groups that need no word license after them there.
FORMS = [
    (6, 1.0, "spdx license identifier {name}", 3),
    (5, 1.0, "(?:licensed|released|distributed|published|available|provided) (?:to you )?(?:under|in accordance with)" + _UNDER + " {name}", 2),
    (5, 1.0, "(?:subject to|governed by|covered by)" + _UNDER + " {name}", 2),
    (4, 0.95, "license[sd]? {name}", 3),
    (3, 0.9, "you may (?:use|copy|obtain|redistribute)[a-z ]{{0,60}} under" + _UNDER + " {name}", 2),
    (3, 0.9, "you may (?:use|copy|obtain|redistribute)[a-z ]{{0,60}} {name}", 1),
    (2, 0.8, "{name} (?:see|full text|terms|as published)", 1),
    (1, 0.6, "{name}", 1),
]
VERSION = r"(?: (?:version |v)?[0-9](?: [0-9])?(?: or later| only)?)?"
# Notices that name no license: label, words that must occur, pattern, priority, confidence.
NOTICES = [
    ("all-rights-reserved", "all rights reserved", "all rights reserved", 2, 0.7),
    ("copyright", "copyright", "copyright (?:c )?[0-9]{4}", 1, 0.4),
    ("public-domain", "public domain", "(?:released|dedicated|placed|in)(?: in)?(?: into| to)? the public domain", 3, 0.8),
]


@dataclass(frozen=True)
class Rule:
    label: str
    pattern: re.Pattern
    priority: int
    confidence: float


def _compiled(words: str) -> re.Pattern:
    return re.compile(f" {words.replace(' license', ' licen[cs]e')}(?= )")


def _named(groups: tuple[str, ...], plain: int) -> str:
    """Pattern of a license's names; those after the first ``plain`` groups need the word license behind them."""
    longest_first = lambda part: "|".join(sorted(filter(None, "|".join(part).split("|")), key=len, reverse=True))
    free, tied = longest_first(groups[:plain]), longest_first(groups[plain:])
    forms = [f"(?:{free}){VERSION}(?: license)?{VERSION}"] if free else []
    forms += [f"(?:{tied}){VERSION} license{VERSION}"] if tied else []
    return f"(?:gnu )?({'|'.join(forms)})"


def signature_rules() -> list[tuple[list[str], list[Rule]]]:
    """For every license its names and their rules, one for each sentence form; then the general notices."""
    found = [([n for n in "|".join(groups).split("|") if n],
              [Rule(label, _compiled(form.format(name=_named(groups, plain))), priority, confidence) for priority, confidence, form, plain in FORMS])
             for label, groups in LICENSES.items()]
    return found + [([needed], [Rule(label, _compiled(words), p, c)]) for label, needed, words, p, c in NOTICES]


# One byte for each byte: A-Z as a-z, ASCII letters and digits and all non-ASCII bytes kept, the rest as blanks.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


class Scanner:
    """Finds phrases and rules in one text at a time."""

    def __init__(self) -> None:
        word_set = lambda name: frozenset(name.encode().split())
        self.rules = [([word_set(n) for n in names], rules) for names, rules in signature_rules()]
        self.phrases = [word_set(p) for p in PHRASES]
        self.known = frozenset([b"licence"]).union(*self.phrases, *[n for names, _ in self.rules for n in names])

    def scan(self, text: bytes) -> tuple[int, list[dict], list[dict]]:
        """Number of words, places of the phrases, and detections of the rules after suppression."""
        words = text.translate(_WORD_BYTES).split()
        present = self.known.intersection(words)
        if b"licence" in present:
            present |= {b"license"}
        possible = [rule for names, rules in self.rules if any(n <= present for n in names) for rule in rules]
        if not possible and not any(p <= present for p in self.phrases):
            return len(words), [], []
        line = (b" " + b" ".join(words) + b" ").decode("utf-8", "surrogateescape")
        places = []
        for phrase, label in PHRASES.items():
            at, word, seen = line.find(f" {phrase} "), 0, 0
            while at >= 0:
                word, seen = word + line.count(" ", seen, at), at
                places.append({"label": label, "first": word, "last": word + phrase.count(" ")})
                at = line.find(f" {phrase} ", at + 1)
        return len(words), places, self._detections(line, possible)

    @staticmethod
    def _detections(line: str, rules: list[Rule]) -> list[dict]:
        found = [(m.start() + 1, m.end(), m.start(m.lastindex or 0), rule) for rule in rules for m in rule.pattern.finditer(line)]
        # Longer spans first, so that whatever contains a span is already there; of equal spans the longer name.
        # Overlaps are few and lie close together.
        found.sort(key=lambda x: (x[0], -x[1], -x[3].priority, x[2], x[3].label))
        kept, open_spans = [], []
        for start, end, _, rule in found:
            open_spans = [s for s in open_spans if s[1] > start]
            if not any(s[1] >= end and s[2].priority >= rule.priority for s in open_spans):
                open_spans.append((start, end, rule))
                kept.append((start, end, rule))
        word, seen, out = 0, 0, []
        for start, end, rule in kept:
            word, seen = word + line.count(" ", seen, start - 1), start - 1
            out.append({"label": rule.label, "first": word, "last": word + line.count(" ", start, end), "confidence": rule.confidence})
        return out


_SCANNER: list[Scanner] = []


def scan_licenses(docs: DataFrame, text_col: str = "text", keep: list[str | Column] | None = None) -> DataFrame:
    """The columns ``keep`` of every row with ``n_words``, ``places`` and ``detections``.

    ``places``: every place of the ``PHRASES`` as ``label, first, last`` (word
    numbers from 0); ``detections``: what the signature rules find, with a
    ``confidence``.  Null and empty texts have 0 words and no finds.
    """
    kept = docs.select(*(keep or []))
    place = "label string, first long, last long"
    added = f"n_words long, places array<struct<{place.replace(' string', ':string').replace(' long', ':long')}>>, " \
            "detections array<struct<label:string,first:long,last:long,confidence:double>>"
    fields = kept.sparkSession.createDataFrame([], added).schema
    schema = kept.schema
    for field in fields:
        schema = schema.add(field)
    span = [("label", pa.string()), ("first", pa.int64()), ("last", pa.int64())]
    types = [pa.int64(), pa.list_(pa.struct(span)), pa.list_(pa.struct([*span, ("confidence", pa.float64())]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not _SCANNER:
            _SCANNER.append(Scanner())
        for batch in batches:
            rows = [_SCANNER[0].scan(t.as_py() or b"") for t in batch.column(batch.num_columns - 1)]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *columns], schema.names)

    return docs.select(*(keep or []), F.col(text_col).cast("binary").alias("_text")).mapInArrow(scan, schema)
