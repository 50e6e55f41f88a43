"""Plain Python versions of what the corpus operators compute, for small inputs."""

import hashlib
import re

import xxhash

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def simhash(text, k=3):
    words = WORDS.findall(lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(prints, radius=3):
    """For every (id, fingerprint) the smallest id reachable over links."""
    parent = {p: p for _, p in prints}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    values = list(parent)
    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= radius:
                parent[root(a)] = root(b)
    least = {}
    for i, p in prints:
        r = root(p)
        least[r] = min(least.get(r, i), i)
    return [least[root(p)] for _, p in prints]


def statistics(text):
    text = text or ""
    words = WORDS.findall(text)
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = {}
    for w in windows:
        count[w] = count.get(w, 0) + 1
    covered = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": sum(c in "#*$%&|<>" for c in text),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(covered)}


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else 2 * d - 9 * (d > 4)
    return total % 10 == 0


def personal(text):
    text = text or ""
    digits = lambda m: re.sub("[^0-9]", "", m)
    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, regex, ok in kinds for m in re.finditer(regex, text) if ok(m[0])]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def phrase_places(text, phrases):
    words = license_words(text)
    found = []
    for phrase, label in phrases.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(p)] == p]
    return len(words), sorted(found)


def merkle(rows):
    """For rows of (group, key, leaf, replacement): leaf place -> (subroot, root, proof, folded root)."""
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()

    def grow(level):
        levels = [level]
        while len(levels[-1]) > 1:
            levels.append([digest(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
        return levels

    def siblings(levels, place):
        for level in levels[:-1]:
            start = place - place % 16
            yield level[start:place], level[place + 1:start + 16]
            place //= 16

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        groups.setdefault(row[0], []).append(row)
    trees = [grow([r[2] for r in members]) for members in groups.values()]
    top = grow([t[-1][0] for t in trees])
    found = []
    for number, (members, tree) in enumerate(zip(groups.values(), trees)):
        for place, row in enumerate(members):
            path = [*siblings(tree, place), *siblings(top, number)]
            folded = row[3]
            for left, right in path:
                folded = digest([*left, folded, *right])
            found.append((*row, tree[-1][0], top[-1][0], digest([x for left, right in path for x in left + right]), folded))
    return found


def aligned(a, b):
    """Two token sequences of (id, bytes) over the same text: their groups as text, and all linked id pairs."""
    ends = lambda tokens: [sum(len(t[1]) for t in tokens[:i + 1]) for i in range(len(tokens))]
    ends_a, ends_b = ends(a), ends(b)
    groups, start_a, start_b = [], 0, 0
    for i, end in enumerate(ends_a):
        if end in ends_b:
            j = ends_b.index(end)
            groups.append(",".join(str(t[0]) for t in a[start_a:i + 1]) + "|" + ",".join(str(t[0]) for t in b[start_b:j + 1]))
            start_a, start_b = i + 1, j + 1
    links = [(x[0], y[0]) for x, end_x in zip(a, ends_a) for y, end_y in zip(b, ends_b)
             if max(end_x - len(x[1]), end_y - len(y[1])) < min(end_x, end_y)]
    return ";".join(groups), links
