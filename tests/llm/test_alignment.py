"""Aligned tokens against a plain union of overlapping byte ranges."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest

from agora.llm import token_alignment as alignment

# Made-up texts: marks of tokenizers, signs that pieces use themselves, and characters cut into bytes.
TEXTS = [
    "The quick brown fox", "the the the", "a", " lead", "two  spaces   three", "x\r\n\ty ", "naïve café, façade", "日本語のテキスト", "👩‍👩‍👧 family 🏳️‍🌈!",
    "say <|endoftext|> and <s> or </s>", "<0x41> is no byte", "a▁b", "​zero", None, "", "the the the", "internationalisation " * 300, "\0 nul",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, alignment.BYTE_TOKENIZER), os.path.join(folder, alignment.PIECE_TOKENIZER)


def _tokens(files, texts):
    """``(id, bytes)`` of all tokens by both tokenizers, from their own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    of = {chr(c): c for c in (*range(33, 127), *range(161, 173), *range(174, 256))}
    of |= {c: k for c, k in zip(sorted(set(ByteLevel.alphabet()) - set(of)), (k for k in range(256) if k not in of.values()))}
    for text in texts:
        whole = " " + (text or "")
        left = [(k, bytes(of[c] for c in a.id_to_token(k))) for k in a.encode(whole, add_special_tokens=False).ids]
        right = [(k, bytes([int(b.id_to_piece(k)[3:5], 16)]) if b.is_byte(k) else b.id_to_piece(k).replace("▁", " ").encode()) for k in b.encode(text or "")]
        same = all(b"".join(t for _, t in side) == whole.encode() for side in (left, right))
        yield (left, right) if text and same else ([], [])


def _spans(tokens):
    ends = np.cumsum([0, *(len(t) for _, t in tokens)]).tolist()
    return list(zip(ends, ends[1:]))


def _wanted(files, texts):
    rows, held = [], Counter()
    for a, b in _tokens(files, texts):
        spans_a, spans_b = _spans(a), _spans(b)
        links = [(i, j) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e]
        shared = sorted({e for _, e in spans_a} & {f for _, f in spans_b})
        groups, start = [], 0
        for end in shared:
            inside = lambda tokens, spans: ",".join(str(k) for (k, _), (s, e) in zip(tokens, spans) if start <= s and e <= end)
            groups.append(f"{inside(a, spans_a)}|{inside(b, spans_b)}")
            start = end
        pairs = Counter((a[i][0], b[j][0]) for i, j in links)
        held.update(set(pairs))
        rows.append((len(a), len(b), len(groups), len(links), pairs, sha256(";".join(groups).encode()).hexdigest() if a else ""))
    most = defaultdict(int)
    for (x, _), n in held.items():
        most[x] = max(most[x], n)
    return [(*r[:4], sum(t for p, t in r[4].items() if held[p] == most[p[0]]), sum(t * held[p] for p, t in r[4].items()), r[5]) for r in rows]


def test_alignment_matches_brute_force(spark, files):
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x", 1), (None, TEXTS[0], "x", 1)], "doc_id long, text string, row string, n long")
    found = alignment.aligned_documents(docs.repartition(3), *files).collect()
    wanted = _wanted(files, [*TEXTS, TEXTS[3], TEXTS[0]])
    assert Counter(tuple(r) for r in found) == Counter((k, *w) for k, w in zip([*range(len(TEXTS)), 3, None], wanted))
    assert sum(w[0] == 0 for w in wanted) == 3  # null, empty and the text with a piece's own sign
    assert alignment.aligned_documents(docs.limit(0), *files).count() == 0


def test_long_texts_take_turns():
    slices = list(alignment._in_turns([10, alignment.AT_ONCE + 1, 5, 5]))
    assert [(s.start, s.stop) for s in slices] == [(0, 1), (1, 2), (2, 4)]
    assert list(alignment._in_turns([])) == []
