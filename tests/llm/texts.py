"""Made-up texts for the tests: prose, copies, repeated passages and odd rows."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LONG_WORDS = 30_000


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeimnorstu", k=rng.randint(2, 7))) for _ in range(n)]


def changed(rng: random.Random, text: list[str], times: int) -> list[str]:
    out = list(text)
    for _ in range(times):
        out[rng.randrange(len(out))] = words(rng, 1)[0]
    return out


def corpus(seed: int = 1) -> list[tuple]:
    """Rows of `SCHEMA` with copies, shared passages, odd white space, NULL and empty texts."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    texts = [" ".join(words(rng, rng.randint(1, 300))) for _ in range(60)]
    base = words(rng, 200)
    texts += [" ".join(changed(rng, base, n)) for n in (0, 1, 2, 3, 4, 8, 30) for _ in range(6)]
    texts += [" ".join([*words(rng, 30), *passage[: rng.randint(30, 60)], *words(rng, 20)]) for _ in range(12)]
    texts += [texts[3]] * 9
    texts += [" ".join(["again"] * 90), "\t \n", "", "one", "two words", "Mixed CASE text here", "mixed case TEXT here"]
    texts += ["é ü ß 漢字 \U0001f600 \x0b\x0c x\x00y  z \r\n", "▁ a▁b  c ", " ".join(words(rng, LONG_WORDS))]
    rows = [(i, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), len(text)) for i, text in enumerate(texts)]
    return rows + [(len(rows), None, None, None, None)]
