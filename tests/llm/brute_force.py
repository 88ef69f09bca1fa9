"""Plain Python versions of what the operators compute, for small inputs."""

import hashlib
import itertools
import math
import re
import zlib
from collections import Counter, defaultdict

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_LOWER = {c: c + 32 for c in range(65, 91)}


def lower(text):
    return text.translate(_LOWER)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def quality(text):
    words = WORD.findall(text or "")
    windows = defaultdict(list)
    for i in range(len(words) - 2):
        windows[tuple(words[i:i + 3])].append(i)
    repeated = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def near_duplicates(texts):
    """{id: (size of the shingle set, smallest id of its component)}"""
    sets = {}
    for key, text in texts.items():
        words = WORD.findall(lower(text or ""))
        sets[key] = ({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5
                     else {tuple(words)} if words else set())
    holders = defaultdict(list)
    for key in sorted(sets):
        for shingle in sets[key]:
            holders[shingle].append(key)
    parent = {key: key for key in sets}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for key in sorted(sets):
        shared = Counter(other for shingle in sets[key] for other in holders[shingle] if other < key)
        for other, n in shared.items():
            if 100 * n >= 75 * (len(sets[key]) + len(sets[other]) - n):
                a, b = find(key), find(other)
                parent[max(a, b)] = min(a, b)
    return {key: (len(sets[key]), find(key)) for key in sets}


def entities(text):
    text, found = text or "", []
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
             "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    if "@" not in text:  # the plain pattern takes minutes on long words
        del kinds["email"]
    for kind, pattern in kinds.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
            luhn = sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 13 <= len(digits) <= 19 and luhn or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, m.start(), m.end()))
    return found


def unigram_scores(texts, held_out):
    tokens = {key: [*WORD.findall(lower(text or "")), None] for key, text in texts.items()}
    counts = Counter(t for key in tokens if not held_out(key) for t in tokens[key])
    n, v = sum(counts.values()), len(counts)
    return {key: (len(own), sum(counts[t] > 0 for t in own), n,
                  sum(math.log10((counts[t] + 0.5) / (n + 0.5 * (v + 1))) for t in own)) for key, own in tokens.items()}


def benchmark_hits(texts, items):
    """{id: (words, words hit, ids of items found)}"""
    windows = defaultdict(set)
    for item, text in items:
        words = ALPHANUMERIC.findall(lower(text or ""))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i:i + size])].add(item)
    sizes, result = {len(w) for w in windows}, {}
    for key, text in texts.items():
        words, hit, found = ALPHANUMERIC.findall(lower(text or "")), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if (window := tuple(words[i:i + size])) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[window]
        result[key] = (len(words), len(hit), found)
    return result


def without_shared_lines(texts):
    """{id: (lines, dropped, text left)}"""
    holders = defaultdict(set)
    key_of = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    for key, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(key)
    result = {}
    for key, text in texts.items():
        lines = (text or "").split("\n")
        left = [line for line in lines if len(k := key_of(line)) < 10 or min(holders[k]) == key]
        result[key] = (len(lines), len(lines) - len(left), "\n".join(left))
    return result


def held_out(key):
    return zlib.crc32(str(key).encode()) % 5 == 1


def equal_texts(rows):
    """[(id, smallest id with an equal text, texts equal to it, whether it stays, digest)] of (id, text) rows"""
    groups = defaultdict(list)
    for key, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(key)
    return sorted((key, min(keys), len(keys), key == min(keys), sha(text)) for text, keys in groups.items() for key in keys)


def runs(words):
    """[(start, length, period)] of the periodic runs, by start, then period"""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period), period)
            start = max(end, start + 1)
    return sorted((a, b - a, period) for (a, b), period in found.items())


def collapsed(words, found):
    dropped = {i for start, length, period in found for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def filter_audit(rows, labels):
    """{(part, order, step): counts} of (id, text, part) rows; labels: {id: (good, toxic)}"""
    first, cells = {}, Counter()
    for key, text, _ in rows:
        first[text or ""] = min(first.get(text or "", key), key)
    for key, text, part in rows:
        text, words = text or "", WORD.findall(text or "")
        failed = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                  "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                  "E": first[text] < key}
        cells[part or "", "".join(f for f in failed if failed[f]), labels.get(key, (False, False))] += 1
    result = {}
    for part in {part for part, _, _ in cells}:
        own, removed = [(m, l, n) for (p, m, l), n in cells.items() if p == part], Counter()
        for order in map("".join, itertools.permutations("ABCDE")):
            for step, name in enumerate(order):
                reach = [(m, l, n) for m, l, n in own if not set(m) & set(order[:step])]
                here = [(l, n) for m, l, n in reach if name in m]
                gone = sum(n for _, n in here)
                removed[name] += gone
                result[part, order, step + 1] = [
                    sum(n for m, _, n in reach) - gone, gone, sum(n for m, _, n in own if name in m) - gone,
                    sum(n for m, _, n in own if m == name), sum(n for l, n in here if l[0]), sum(n for l, n in here if l[1])]
        for (p, order, step), counts in result.items():
            if p == part:
                counts.append(removed[order[step - 1]])
    return {key: tuple(counts) for key, counts in result.items()}
