"""Plain single-process versions of what the distributed operators compute."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def components(ids, links):
    """Smallest id that each id reaches."""
    parent = {i: i for i in ids}

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def shingles(text, k):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + k]) for i in range(max(len(found) - k, 0) + 1)} if found else set()


def without_repeats(texts, window):
    """Words of each text that no repeated window covers."""
    split = [WORD.findall(text or "") for text in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    kept = []
    for w in split:
        covered = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                covered.update(range(i, i + window))
        kept.append([x for i, x in enumerate(w) if i not in covered])
    return split, kept
