"""Slow, plain versions of the document jobs, one text or pair at a time."""

import hashlib
import math
import re
import struct
from collections import Counter, defaultdict
from itertools import permutations

LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def letter_words(text):
    return LETTER_WORD.findall((text or "").translate(LOWER))


def spaced_words(text):
    return SPACED_WORD.findall(text or "")


def license_phrases(text):
    words = letter_words(text)
    found = [(i, label) for phrase, label in (("cc by", "cc-by"), ("general public license", "gpl"),
                                              ("all rights reserved", "reserved"))
             for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in found})))


def license_notices(text, notices):
    """Labels of all notices of which a block of twice their length holds 80 % and every telling phrase."""
    words, labels = letter_words(text), set()
    for notice, (label, *telling) in notices.items():
        size, tokens = len(notice.split()), set(notice.split())
        for at in range(0, len(words), size):
            block = words[at:at + 2 * size]
            if 10 * len(tokens & set(block)) >= 8 * len(tokens) and all(f" {t} " in f" {' '.join(block)} " for t in telling):
                labels.add(label)
    return labels


def quality_counts(text):
    words, text = spaced_words(text), text or ""
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    seen, again = set(), 0
    for line in text.split("\n"):
        if spaced_words(line):
            again += line in seen
            seen.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(inside),
            len(words) < 10 or 100 * len(inside) > 20 * len(words))


def passages_removed(texts, size=400):
    """Bytes, removed bytes, removed runs and digest of the rest, for each text."""
    seen = Counter(d[i:i + size] for d in ((t or "").encode() for t in texts) for i in range(len(d) - size + 1))
    out = []
    for text in texts:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if seen[data[i:i + size]] > 1:
                gone[i:i + size] = b"\1" * size
        runs = len(re.findall(b"\1+", bytes(gone)))
        out.append((len(data), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()))
    return out


def contamination(text, items, size=13):
    words, hit, met = letter_words(text), set(), set()
    places = defaultdict(list)
    for length in {min(size, len(letter_words(t))) for _, t in items} - {0}:
        for i in range(len(words) - length + 1):
            places[tuple(words[i:i + length])].append(i)
    for item, item_text in items:
        asked = letter_words(item_text)
        for j in range(max(1, len(asked) - size + 1) if asked else 0):
            window = tuple(asked[j:j + size])
            for i in places.get(window, ()):
                hit.update(range(i, i + len(window)))
                met.add(str(item))
    return len(words), len(hit), len(met), sha(",".join(sorted(met))), bool(hit) and 20 * len(hit) >= len(words)


def longest_passage(text, items, size=13):
    """Words, start and item of the longest run of words that an item has too: 13, or a whole shorter item."""
    words, best = letter_words(text), (0, None, None)
    for item, item_text in items:
        asked = letter_words(item_text)
        least = min(size, len(asked))
        before = [0] * (len(asked) + 1)
        for i, word in enumerate(words):
            now = [0] * (len(asked) + 1)
            for j, other in enumerate(asked):
                if word == other:
                    n = now[j + 1] = before[j] + 1
                    if n >= least:
                        best = min(best, (-n, i - n + 1, str(item)), key=lambda b: (b[0], b[1] or 0, b[2] or ""))
            before = now
    return (-best[0] or None, *best[1:])


def near_duplicates(rows, percent=90, size=3):
    """(doc_id, set size, component, links) of each (doc_id, text) row, by comparing all pairs."""
    sets = []
    for _, text in rows:
        words = spaced_words((text or "").translate(LOWER))
        sets.append({tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root, links = list(range(len(rows))), [0] * len(rows)

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, one in enumerate(sets):
        for j in range(i):
            small, large = sorted((len(one), len(sets[j])))
            if small and 100 * small >= percent * large:
                both = len(one & sets[j])
                if 100 * both >= percent * (small + large - both):
                    links[i], links[j] = links[i] + 1, links[j] + 1
                    a, b = find(i), find(j)
                    root[max(a, b)] = min(a, b)
    lowest = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            lowest[find(i)] = min(doc, lowest.get(find(i), doc))
    return [(doc, len(s), lowest.get(find(i)), links[i]) for i, ((doc, _), s) in enumerate(zip(rows, sets, strict=True))]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def personal_data(text):
    text, out = text or "", {}
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    out["email"] = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out["ip"] = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                 if all(int(p) <= 255 for p in m[0].split("."))]
    out["card"] = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
                   if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
    out["phone"] = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
    return (*map(len, out.values()), sha(",".join(f"{k}:{a}:{b}" for k, spans in out.items() for a, b in spans)))


def secrets(text):
    text, found, n = text or "", [], [0, 0, 0]
    ask = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for kind, (pattern, group, least) in enumerate(((ask, 2, 8), ("AKIA[A-Z0-9]+", 0, 16), ("[0-9a-f]+", 0, 32))):
        for m in re.finditer(pattern, text):
            if len(m[group]) >= least:
                found.append((m.start(), kind, m.end()))
                n[kind] += 1
    return (*n, sha(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(found))))


def filter_audit(rows, marks):
    """Counts of every part, filter order and step, by running each order over each document."""
    first, labels, facts = {}, defaultdict(lambda: (False, False)), []
    for doc, text, _ in rows:
        if doc is not None:
            first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, quality, toxic in marks:
        if doc is not None:
            labels[doc] = (labels[doc][0] or quality == 1, labels[doc][1] or toxic == 1)
    for doc, text, part in rows:
        text = text or ""
        words = spaced_words(text)
        failed = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                  "E": doc is not None and doc > first[text]}
        facts.append((part or "", {f for f in failed if failed[f]}, *(labels[doc] if doc is not None else (False, False))))
    out = []
    for part in {f[0] for f in facts}:
        own, steps, shares = [f[1:] for f in facts if f[0] == part], [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for at, name in enumerate(order):
                gone = [f for f in left if name in f[0]]
                before, left = left, [f for f in left if name not in f[0]]
                shares[name] += len(gone)
                steps.append((order, at + 1, len(left), len(gone), sum(name in f[0] for f in own) - sum(name in f[0] for f in before),
                              sum(f[0] == {name} for f in own), sum(f[1] for f in gone), sum(f[2] for f in gone)))
        out += [(part, *s, shares[s[0][s[1] - 1]]) for s in steps]
    return out


def hard_negatives(rows, is_anchor):
    """Negatives of each anchor and positive, by scoring all rows for each anchor."""
    known = {}
    for vec, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole = [math.floor(256 * struct.unpack("f", struct.pack("f", x))[0]) for x in vector]
            whole += [0] * (8 - len(whole))
            known[vec] = min(known.get(vec, (label, whole)), (label, whole))
    out = []
    for vec, (label, vector) in known.items():
        if not is_anchor(vec):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other, strict=True)), i, own)
                        for i, (own, other) in known.items() if i != vec)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fits = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            out += [(vec, positive, at + 1, i, -score, -negative) for at, (negative, i, _) in enumerate(fits[:10])]
    return out
