"""Aligned tokens against a version that walks through each text byte by byte."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from rowtrail.llm import token_alignment
from rowtrail.llm.jobs import tokenizer_agreement

TEXTS = [
    None, "", " ", "a", "Plain words, and 12,345 numbers!", "  two  spaces\n\n\tand\ttabs ", "Éàü ß 漢字 \U0001F600‍",
    "<|endoftext|> <s> </s> <0x41> <unk>", "a ▁ b", "x" * 3000, "don't we'll I'M", "ﬁ ﬂ ½ Å", "nul \x00 end",
    "the cat and the dog and the cat", "the cat and the dog and the cat", "  line\r\n",
]
TEXTS.sort(key=str)


def plain_tokens(text, a, b):
    """(id, bytes) of both vocabularies' tokens, or nothing if they do not spell the text."""
    if not text:
        return [], []
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    octet = dict(zip(map(chr, shown), shown)) | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(shown)))}
    encoded = a.encode(" " + text, add_special_tokens=False)
    one = [(i, bytes(octet[c] for c in t)) for i, t in zip(encoded.ids, encoded.tokens)]
    two = []
    for i in b.encode(text):
        piece = b.id_to_piece(i)
        two.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (one, two) if all(b"".join(t for _, t in side) == whole for side in (one, two)) else ([], [])


def plain_alignment(one, two):
    """Groups as text, and all pairs of ids that share a byte."""
    owner = [[k for k, (_, t) in enumerate(side) for _ in t] for side in (one, two)]
    links = sorted(set(zip(*owner)))
    groups, last = [], (-1, -1)
    ends = [{sum(len(t) for _, t in side[: k + 1]) for k in range(len(side))} for side in (one, two)]
    for end in sorted(ends[0] & ends[1]):
        now = (owner[0][end - 1], owner[1][end - 1])
        groups.append("|".join(",".join(str(i) for i, _ in s[p + 1 : n + 1]) for s, p, n in zip((one, two), last, now)))
        last = now
    return groups, [(one[i][0], two[j][0]) for i, j in links]


def test_agreement_follows_its_definition(spark, tmp_path):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligned = {i: (plain_tokens(t, a, b), *plain_alignment(*plain_tokens(t, a, b))) for i, t in enumerate(TEXTS)}
    counts = Counter(link for _, _, links in aligned.values() for link in links)
    most = Counter()
    for (_, right), n in counts.items():
        most[right] = max(most[right], n)
    rows = [(i, t, "unused") for i, t in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, row string").write.parquet(str(tmp_path / "documents.parquet"))
    want = {
        (
            i, len(one), len(two), len(groups), len(links), sum(counts[x] == most[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for i, ((one, two), groups, links) in aligned.items()
    }
    assert {tuple(r) for r in tokenizer_agreement(spark, str(tmp_path)).collect()} == want
    assert sum(bool(w[-1]) for w in want) >= 9

    known = token_alignment.vocabularies()
    tokens = token_alignment.tokenize(spark.read.parquet(str(tmp_path / "documents.parquet")), known)
    pairs = token_alignment.pair_counts(tokens, known)
    support = token_alignment.link_support(tokens, pairs, known, common=40)  # most pairs are rare then
    ids = {r.row: r.doc_id for r in tokens.collect()}
    assert {(ids[r.row], r.n_best, r.count_sum) for r in support.collect()} == {(w[0], w[5], w[6]) for w in want}


def test_repeated_and_missing_ids_and_an_empty_table(spark):
    known = token_alignment.vocabularies()
    docs = spark.createDataFrame([(None, "one two"), (3, "one two"), (3, "one two")], "doc_id long, text string")
    found = token_alignment.align(token_alignment.tokenize(docs, known), known).collect()
    assert [r.doc_id for r in found].count(3) == 2 and len({r.groups for r in found}) == 1 and len(found) == 3
    none = token_alignment.tokenize(docs.limit(0), known)
    assert token_alignment.align(none, known).count() == 0
    assert token_alignment.link_support(none, token_alignment.pair_counts(none, known), known).count() == 0


def test_both_encoders_of_long_and_short_texts_agree():
    encode_a, _ = token_alignment.vocabularies().encoders()
    part = "It's 12,5 % of   Éàü 漢字. <|endoftext|>\n" * 10
    text = part * (token_alignment.FAST_CHARS // len(part))
    slow = encode_a(text + part)
    assert slow[: len(encode_a(text)) - 1] == encode_a(text)[:-1] and len(text + part) > token_alignment.FAST_CHARS
    assert len(encode_a(" " * 2_000_000)) > 1
