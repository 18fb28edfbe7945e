"""Plain Python versions of the text operators, for tests only: short,
slow and obvious."""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text) -> str:
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def quality(text) -> tuple:
    text = text or ""
    w = WORD.findall(text)
    grams = [tuple(w[i : i + 5]) for i in range(len(w) - 4)]
    seen = Counter(grams)
    inside = {i + j for i, g in enumerate(grams) if seen[g] > 1 for j in range(5)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (
        len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
        len(w) < 10 or 100 * len(inside) > 20 * len(w),
    )


def contamination(docs: dict, items: dict, window: int = 13) -> dict:
    passages = defaultdict(set)
    for item, text in items.items():
        w = TERM.findall((text or "").translate(LOWER))
        for i in range(max(len(w) - window, 0) + 1 if w else 0):
            passages[tuple(w[i : i + window])].add(str(item))
    out = {}
    for d, text in docs.items():
        w = TERM.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in {len(p) for p in passages}:
            for i in range(len(w) - n + 1):
                if p := passages.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= p
        out[d] = (len(w), len(hit), len(found), sha(",".join(sorted(found))), bool(hit) and 20 * len(hit) >= len(w))
    return out


def repeats(docs: dict, window: int, split) -> dict:
    """Positions of each document covered by a window that also starts earlier."""
    seen, out = set(), {}
    for d in sorted(docs):
        units = split(docs[d] or "")
        gone = set()
        for i in range(len(units) - window + 1):
            key = units[i : i + window]
            key = key if isinstance(key, bytes) else tuple(key)
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        out[d] = (units, gone)
    return out


def repeated_words(docs: dict, window: int = 20) -> dict:
    found = repeats(docs, window, WORD.findall)
    return {d: (len(w), len(g), sha(" ".join(x for i, x in enumerate(w) if i not in g))) for d, (w, g) in found.items()}


def repeated_bytes(docs: dict, window: int = 100) -> dict:
    found = repeats(docs, window, str.encode)
    return {
        d: (len(b), len(g), sum(i - 1 not in g for i in g), sha(bytes(x for i, x in enumerate(b) if i not in g)))
        for d, (b, g) in found.items()
    }


def near_duplicates(docs: dict) -> dict:
    sets = {}
    for d, text in docs.items():
        w = WORD.findall((text or "").translate(LOWER))
        sets[d] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    where = defaultdict(list)
    for d, s in sets.items():
        for x in s:
            where[x].append(d)
    group = {d: d for d in docs}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in docs:
        both = Counter(b for x in sets[a] for b in where[x] if b < a)
        for b, n in both.items():
            if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
                x, y = top(a), top(b)
                group[max(x, y)] = min(x, y)
    return {d: (len(sets[d]), top(d)) for d in docs}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10 == 0


def personal_data(text) -> list:
    text = text or ""
    digits = lambda x: re.sub("[^0-9]", "", x)
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda x: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda x: all(int(p) <= 255 for p in x.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda x: 16 <= len(digits(x)) <= 19 and luhn(digits(x))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda x: 8 <= len(digits(x)) <= 15),
    }
    return [(k, m.start(), m.end()) for k, (p, ok) in kinds.items() for m in re.finditer(p, text) if ok(m[0])]
