"""Token alignment against whole texts encoded by the tokenizers themselves, on made-up rows."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa

from shelfwise.llm import token_alignment

FOLDER = os.environ.get("TOKENIZER_DIR", "")
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")


def _texts():
    rng = random.Random(4)
    letters = [
        "a", "the", "é", "ß", "😀", "日本", "\n", "\t", " ", "  ", "\xa0", " ", "　", "\x1c", "\x85", "\r\n", ");\r", "\r",
        "'s", "1999", "<s>", "▁", "..",
    ]
    odd = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 60))) for _ in range(400)]
    plain = ["The quick brown fox jumps over the lazy dog.\nIt's <|endoftext|> </s> <unk> fine. ", " lead", "x ", " ", "\n", "a\x00b"]
    return [*plain, *odd, "unbroken" * 4000, "many words " * 9000, "", None, plain[0]]


def _expected(texts):
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_file(PATHS[0])
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    letters = token_alignment._bytes_by_letter()
    found = []
    for text in texts:
        of_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        of_b = b.encode(text) if text else []
        a_bytes = [bytes(letters[c] for c in a.id_to_token(k)) for k in of_a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b.is_byte(k) else p.replace("▁", " ").encode() for k, p in zip(of_b, map(b.id_to_piece, of_b))]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
            of_a, of_b, a_bytes, b_bytes = [], [], [], []
        a_ends, b_ends = [*accumulate(map(len, a_bytes))], [*accumulate(map(len, b_bytes))]
        at_a, at_b = dict(zip(a_ends, of_a)), dict(zip(b_ends, of_b))
        links = [(at_a[end], at_b[end]) for end in a_ends if end in at_b]
        cuts = sorted({*a_ends} & {*b_ends})
        groups = []
        i = j = 0
        for cut in cuts:
            k, m = a_ends.index(cut, i) + 1, b_ends.index(cut, j) + 1
            groups.append(f"{','.join(map(str, of_a[i:k]))}|{','.join(map(str, of_b[j:m]))}")
            i, j = k, m
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        found.append((len(of_a), len(of_b), len(groups), links, digest))
    counts = Counter(link for *_, links, _ in found for link in links)
    highest = Counter()
    for (_, y), n in counts.items():
        highest[y] = max(highest[y], n)
    return [
        (k, n_a, n_b, n_groups, len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest)
        for k, (n_a, n_b, n_groups, links, digest) in enumerate(found)
    ]


def test_documents_align_as_whole_texts_do(spark):
    rows = [(k, t, "x") for k, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string").repartition(3)
    got = sorted(map(tuple, token_alignment.aligned_tokens(docs, *PATHS).collect()))
    assert got == _expected(_texts())


def test_forgotten_stretches_are_encoded_again(monkeypatch):
    monkeypatch.setattr(token_alignment, "REMEMBERED", 50)
    encoder = token_alignment.PairEncoder(*PATHS)
    texts = _texts()[:200]
    want = [row[-1] for row in _expected(texts)]
    for _ in range(2):
        block = encoder.block(pa.array(range(200), pa.int64()), texts)
        assert block.column("groups_sha256").to_pylist() == [want]


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.aligned_tokens(none, *PATHS).count() == 0
