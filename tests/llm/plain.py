"""Plain statements of what the corpus operators return, for comparison on small tables."""

import re
from collections import defaultdict

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SPACE = "\x20\x09-\x0d"


def components(docs, width, percent):
    """{doc_id: (set size, smallest linked doc_id)} by comparing all pairs."""
    sets = {}
    for doc_id, text in docs:
        words = re.findall(f"[^{SPACE}]+", (text or "").translate(LOWER))
        n = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set()
    name = {d: d for d in sets}

    def find(d):
        while name[d] != d:
            d = name[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)):
                both = len(x & y)
                if 100 * both >= percent * (len(x) + len(y) - both):
                    low, high = sorted((find(a), find(b)))
                    name[high] = low
    return {d: (len(sets[d]), find(d)) for d in ids}


def personal_data(text):
    """(kind, start, end) of the fixed formats."""
    digits = lambda s: re.sub("[^0-9]", "", s)

    def luhn(s):
        values = [int(c) for c in digits(s)][::-1]
        return 16 <= len(values) <= 19 and (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    ]
    return [(kind, m.start(), m.end()) for kind, pattern, keep in rules for m in re.finditer(pattern, text or "") if keep(m.group())]


def phrase_report(text, phrases):
    """(words, places, first, last, labels) of licence phrases."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    places = [(i, label) for phrase, label in phrases for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


def url_verdict(url, rules, default="allow"):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].translate(LOWER), m[2]) if m else ("", "")
    fits = [(len(h + p), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *max(fits)[1:]) if fits else (host, path, None, default)


def nearest(vectors, k):
    """{query: [(vec_id, score)]} for vectors of whole numbers whose id is divisible by 100."""
    out = defaultdict(list)
    for q, a in vectors:
        if q % 100 == 0:
            scores = [(-sum(x * y for x, y in zip(a, b)), v) for v, b in vectors if v != q]
            out[q] = [(v, -s) for s, v in sorted(scores)[:k]]
    return out


def without_repeats(docs, unit=r"[^\n]*\n|[^\n]+", least=1):
    """{doc_id: text} without runs of ``least`` words in units whose words, in any case, stand in an earlier unit of the table."""
    seen, out = set(), {}
    for doc_id, text in sorted(docs):
        pieces, run, count = re.findall(unit, text or ""), [], 0
        kept = list(pieces)
        for n, piece in enumerate([*pieces, None]):
            words = piece and tuple(re.findall(r"[^\W_]+", piece.lower()))
            if words in seen and words:
                run.append(n)
                count += len(words)
            elif words or piece is None:
                if run and count >= least:
                    kept[run[0] : run[-1] + 1] = [""] * (run[-1] + 1 - run[0])
                run, count = [], 0
            if words:
                seen.add(words)
        out[doc_id] = text and "".join(kept)
    return out
