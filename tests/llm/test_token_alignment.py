"""Aligned tokens against a plain comparison of byte offsets."""

import os
import random
from collections import Counter

from tokenizers import Tokenizer
import sentencepiece

from costsplit.llm.byte_pairs import byte_letters, token_bytes
from costsplit.llm.token_alignment import align_tokens, pieces_in, with_link_strength
from costsplit.llm.work import WorkFolder

FIRST = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SECOND = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def made_up_texts(n=600):
    rng = random.Random(3)
    parts = ["a", "b", "the", "ing", " ", " ", " ", "  ", "\n", "é", "中国", "\U0001f600", "'s", "23", "!", "<|endoftext|>", "　", "\xa0", "«",
             "՘", "\x00", "Ⅷ", "<s>", "ö"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(0, 50))) for _ in range(n)]
    return [None, "", " ", "  ", "a" * 3000, "a▁b", "fine a ▁b", *texts, "same text", "same text"]


def plainly(texts):
    """Groups and links of each text, from the tokens' bytes alone."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    letters, out = byte_letters(), []
    for text in texts:
        sides = []
        ids = first.encode(" " + (text or ""), add_special_tokens=False).ids
        sides.append([(i, token_bytes(first.id_to_token(i), letters)) for i in ids])
        named = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        sides.append([(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in named])
        if not text or any(b"".join(b for _, b in side) != (" " + text).encode() for side in sides):
            out.append((0, 0, "", []))
            continue
        ends = []
        for side in sides:
            at, found = 0, {}
            for i, piece in side:
                at += len(piece)
                found[at] = i
            ends.append(found)
        groups, links, last = [], [], 0
        for cut in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for at, i in side.items() if last < at <= cut) for side in ends))
            links.append((ends[0][cut], ends[1][cut]))
            last = cut
        out.append((len(sides[0]), len(sides[1]), ";".join(groups), links))
    return out


def test_groups_and_link_counts_equal_a_plain_comparison(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "n_a long, text string, links string")
    docs = rows.selectExpr("n_a AS id", "text", "links AS groups", "links AS other").repartition(4)
    pieces = pieces_in(SECOND)
    found = with_link_strength(align_tokens(docs, FIRST, SECOND), pieces, WorkFolder(spark, "test-alignment")).collect()
    expected = plainly(texts)
    counts = Counter(link for *_, links in expected for link in links)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(found) == len(texts) and sum(not e[0] for e in expected) > 5
    for row in found:
        n_a, n_b, groups, links = expected[row.id]
        assert (row.other, row.n_a, row.n_b, row.groups) == ("kept", n_a, n_b, groups)
        assert row.n_groups == row.n_links == len(links)
        assert row.n_best == sum(counts[link] == highest[link[1]] for link in links)
        assert row.count_sum == sum(counts[link] for link in links)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "id long, text string")
    for rows in (docs, spark.createDataFrame([(1, None)], docs.schema)):
        found = with_link_strength(align_tokens(rows, FIRST, SECOND), pieces_in(SECOND), WorkFolder(spark, "test-alignment"))
        assert [r.n_links for r in found.collect()] == [0] * rows.count()
