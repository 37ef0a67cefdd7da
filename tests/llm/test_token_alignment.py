"""Aligned tokens against the original tokenizers and a comparison of all pairs. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stewardry.llm import token_alignment
from stewardry.llm.bpe import byte_letters
from stewardry.llm.token_alignment import BYTE_TOKENS, PIECES, align_texts, rate_links, read_tokenizers

TEXTS = [None, "", " ", "a", "naïve façade  costs 12,50 €\n\n  indented\tline ", "<|endoftext|> and <s> are plain here <0x41>",
         "日本語のテキスト と 한국어 🙂🙂", "aaaa" * 700, "they'll   say   'tis\r\n\r\n x", "has the piece mark ▁ in it", "\x1c odd \x1d\x85 blanks   end  ",
         "The cat sat on the mat. The cat sat.", "The cat sat on the mat. The cat sat.", "the cat"]


def brute_force(texts):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_TOKENS))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, PIECES))
    letters, rows = byte_letters(), []
    for text in texts:
        plain = (" " + (text or "")).encode()
        ids = a.encode(plain.decode(), add_special_tokens=False).ids, b.encode(text or "")
        spelt = ([bytes(letters[c] for c in a.id_to_token(i)) for i in ids[0]],
                 [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids[1]])
        if not text or any(b"".join(s) != plain for s in spelt):
            rows.append(None)
            continue
        ends = [[sum(map(len, s[:i + 1])) for i in range(len(s))] for s in spelt]
        cuts, groups, last = sorted(set(ends[0]) & set(ends[1])), [], 0
        for cut in cuts:
            groups.append([[i for i, e in zip(side, end) if last < e <= cut] for side, end in zip(ids, ends)])
            last = cut
        rows.append((len(ids[0]), len(ids[1]), groups, Counter((x, y) for xs, ys in groups for x in xs for y in ys)))
    counts = Counter(pair for r in rows if r for pair in r[3])
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    out = []
    for r in rows:
        if not r:
            out.append((0, 0, 0, 0, "", 0, 0))
            continue
        text = ";".join("|".join(",".join(map(str, side)) for side in g) for g in r[2])
        out.append((r[0], r[1], len(r[2]), sum(r[3].values()), text, sum(n for p, n in r[3].items() if counts[p] == best[p[0]]), sum(n * counts[p] for p, n in r[3].items())))
    return out


@pytest.mark.parametrize("frequent, large", [(2**18, 10_000), (4, 1)])
def test_alignment_equals_a_comparison_of_all_tokens(spark, monkeypatch, frequent, large):
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", large)
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choices("ab é.\n\t'1ß漢", k=200)) for _ in range(20)]
    docs = spark.createDataFrame([(i % 30, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, PAIRS string")
    found = rate_links(spark, align_texts(docs, read_tokenizers()), frequent).collect()
    columns = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    assert sorted(tuple(r[c] for c in columns) for r in found) == sorted((i % 30, *e) for i, e in enumerate(brute_force(texts)))


def test_empty_table_and_long_token(spark):
    docs = spark.createDataFrame([(i, t * 500_000) for i, t in enumerate(["x1", "a", " ", "\n ", "é"])], "doc_id long, text string")
    for row in align_texts(docs, read_tokenizers()).collect():
        assert row["n_a"] > 1000 and row["n_links"] >= row["n_a"] and sum(row["times"]) == row["n_links"]
    assert rate_links(spark, align_texts(docs.limit(0), read_tokenizers())).count() == 0
