"""Aligned tokens against the overlaps of every token pair."""

import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from orderlens.llm.merge_path import overlaps
from orderlens.llm.token_alignment import align_tokens
from tests.llm.texts import SCHEMA, corpus

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(ends):
    return list(zip([0, *ends[:-1]], ends))


def test_merge_path_finds_every_overlap():
    rng = random.Random(6)
    for _ in range(200):
        size = rng.choice([1, 5, 300])
        a, b = (sorted({size, *rng.choices(range(1, size + 1), k=rng.randint(0, size))}) for _ in "ab")
        want = [(i, j) for i, (s, e) in enumerate(spans(a)) for j, (t, f) in enumerate(spans(b)) if max(s, t) < min(e, f)]
        for piece in (1, 3, 256):
            assert list(zip(*map(np.ndarray.tolist, overlaps(np.array(a), np.array(b), piece)))) == want


def token_spans(texts):
    """Per text, (id, start, end) of both tokenizers' tokens, or None."""
    byte_level = Tokenizer.from_file(FILES[0])
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    for text in texts:
        if not text or "▁" in text:
            yield None
            continue
        a = byte_level.encode(" " + text, add_special_tokens=False).ids
        sizes_a = [len(byte_level.id_to_token(i)) for i in a]  # one character for each byte
        b = pieces.encode(text)
        sizes_b = [1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode()) for i in b]
        assert sum(sizes_a) == sum(sizes_b) == len(text.encode()) + 1
        yield [[(i, *s) for i, s in zip(ids, spans(np.cumsum(sizes).tolist()))] for ids, sizes in ((a, sizes_a), (b, sizes_b))]


def expected(texts):
    tokens = list(token_spans(texts))
    links = []
    for found in tokens:
        near, first = [], 0
        for a, s, e in found[0] if found else []:
            while found[1][first][2] <= s:
                first += 1
            j = first
            while j < len(found[1]) and found[1][j][1] < e:
                near.append((a, found[1][j][0]))
                j += 1
        links.append(near)
    count = Counter(p for near in links for p in near)
    best = Counter()
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    for found, near in zip(tokens, links):
        if not found:
            yield (0, 0, 0, 0, 0, 0, "")
            continue
        cuts = sorted({e for _, _, e in found[0]} & {e for _, _, e in found[1]})
        groups = [
            "|".join(",".join(str(i) for i, _, e in side if start < e <= end) for side in found) for start, end in spans(cuts)
        ] if len(cuts) < 2000 else None
        yield (
            len(found[0]), len(found[1]), len(cuts), len(near),
            sum(count[p] == best[p[1]] for p in near), sum(count[p] for p in near), groups and ";".join(groups),
        )


def test_equals_all_token_pairs(spark):
    rows = corpus()
    odd = ["<|endoftext|> <s> </s> <unk> <0x41>", "   ", " a  b ", "I'll they'RE 'tis", "   x\u0085y", "ⅷ٣𝟘", "\x00\x01", "▁", "नमस्ते दुनिया 안녕 👩‍👩‍👧"]
    rows += [(1000 + i, t, None, None, None) for i, t in enumerate(odd)] + rows[:30]
    found = align_tokens(spark.createDataFrame(rows, SCHEMA).repartition(5), "doc_id", "text", *FILES).collect()
    want = sorted(((r[0], *e) for r, e in zip(rows, expected([r[1] for r in rows]))), key=lambda r: r[0])
    assert len(found) == len(want)
    for got, row in zip(sorted(map(tuple, found), key=lambda r: r[0]), want):
        assert got[:-1] == row[:-1]
        assert row[-1] in (None, got[-1])


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert align_tokens(empty, "doc_id", "text", *FILES).collect() == []
    nothing = spark.createDataFrame([(None, None, "x", None, None)], SCHEMA)
    assert [tuple(r) for r in align_tokens(nothing, "doc_id", "text", *FILES).collect()] == [(None, 0, 0, 0, 0, 0, 0, "")]
