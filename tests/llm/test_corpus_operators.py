"""Corpus operators against plain versions of their rules, on small rows made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shelfwise.llm import (
    aligned_lines,
    decontamination,
    language_id,
    mixing,
    near_duplicates,
    quality_rules,
    repeated_passages,
    resampling,
    secrets,
    token_counts,
)
from shelfwise.llm.components import connected_components
from shelfwise.llm.words import text_array

DOCS = "doc_id long, text string, source string, kept string, component_id long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _text(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def _rows():
    """Copies, near copies, shared passages, and nulls, empty, repeated and very long rows."""
    rng = random.Random(3)
    texts = [_text(rng, n) for n in (60, 80, 300, 25, 19, 4, 1)]
    passage = _text(rng, 40)
    near = texts[2].split()
    near[100] = "changed"
    texts += [texts[0], " ".join(near), texts[3] + "\n" + passage, passage + "\t" + _text(rng, 30), "a " * 90, "b c " * 50]
    texts += [None, "", " \n\t ", _text(rng, 30_000), "é́ 😀 " * 30, "x" * 5000]
    rows = [(k, t, f"s{k % 3}", "clash", 7) for k, t in enumerate(texts)]
    return [*rows, rows[1], (None, texts[1], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, 0) for k in range(8)], "doc_id long, quality int, toxic int")


def _shingles(text):
    w = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicate_groups(docs, empty):
    rows = _rows()
    sets = [_shingles(r[1]) for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 75 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    names = {g: min((rows[k][0] for k, h in enumerate(group) if h == g and rows[k][0] is not None), default=None) for g in group}
    expected = Counter((r[0], len(s), names[g], r[0] == names[g]) for r, s, g in zip(rows, sets, group))
    assert Counter(map(tuple, near_duplicates.near_duplicate_groups(docs).collect())) == expected
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({(e[0], e[1]) for e in expected if e[3]})
    assert near_duplicates.near_duplicate_groups(empty).count() == 0


def test_rarest_shingles_find_every_link_of_a_template_family(spark):
    """Sets on one template, in pairs that just reach the similarity; a few are far larger or copies of one group."""
    rng = random.Random(5)
    rows = []
    for pair in range(150):
        common = rng.sample(range(300), 150) + [1000 + 100 * pair + k for k in range(50)]
        for side in range(2):
            own = [100_000 + 1000 * pair + 100 * side + k for k in range(rng.randrange(24, 40))]
            rows.append((2 * pair + side, sorted(common + own), 2 * pair + side))
    rows += [(1000 + k, sorted({*range(290), 500_000 + k}), 1000) for k in range(40)]
    rows += [(2000, list(range(290)), 2000), (2001, list(range(5000)), 2001), (2002, [7], 2002), (2003, [7, 8], 2003)]
    sets = spark.createDataFrame(rows, "node long, shingles array<long>, component long")
    found = {tuple(r) for r in near_duplicates._rarest_shared(sets, 75).collect()}
    held = [(node, set(items), group) for node, items, group in rows]
    links = {
        (a, b)
        for a, x, g in held
        for b, y, h in held
        if a < b and g != h and 100 * len(x & y) >= 75 * len(x | y)
    }
    assert len(links) > 100 and links <= found
    assert not any(a >= 1000 and 1000 <= b < 1040 for a, b in found)


def test_components_of_a_long_chain(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(500, 501), (501, 500), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(edges).collect()))
    assert found == {**dict.fromkeys(range(200), 0), 500: 500, 501: 500}


def test_repeated_passages(docs, empty):
    seen, expected = {}, {}
    for doc_id, text, *_ in sorted((r for r in _rows() if r[0] is not None), key=lambda r: r[0]):
        w = WORD.findall(text or "")
        gone = [False] * len(w)
        if doc_id in expected:
            continue
        for k in range(len(w) - 19):
            if seen.setdefault(tuple(w[k : k + 20]), (doc_id, k)) != (doc_id, k):
                gone[k : k + 20] = [True] * 20
        expected[doc_id] = (len(w), sum(gone), " ".join(x for x, g in zip(w, gone) if not g))
    got = repeated_passages.without_repeated_passages(docs).collect()
    assert len(got) == docs.count()
    assert {r[0]: tuple(r[1:]) for r in got if r[0] is not None} == expected
    assert repeated_passages.without_repeated_passages(empty).count() == 0


def test_quality_statistics_and_verdict(spark, docs, empty, labels):
    rows = {r["doc_id"]: r for r in quality_rules.quality(docs, None).collect()}
    for doc_id, text, *_ in _rows():
        text = text or ""
        w = WORD.findall(text)
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        repeated = {k + i for k in range(len(w) - 2) for i in range(3) if windows[tuple(w[k : k + 3])] > 1}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        if doc_id is not None:
            got = rows[doc_id]
            assert got["n_words"] == len(w) and got["word_chars"] == sum(map(len, w))
            assert got["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text))
            assert got["n_dup_lines"] == len(lines) - len(set(lines)) and got["n_repeat_words"] == len(repeated)
            assert got["base_failed"] == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
    rng = random.Random(5)
    good = [(k, _text(rng, 80), 1, 0) for k in range(60)]
    bad = [(100 + k, _text(rng, 80).replace(" ", "$$$ "), 0, 0) for k in range(60)]
    known = spark.createDataFrame(good + bad, "doc_id long, text string, quality int, toxic int")
    model = quality_rules.train(known.drop("quality", "toxic"), known.select("doc_id", "quality"))
    new = spark.createDataFrame([(1, _text(rng, 90)), (2, _text(rng, 90).replace(" ", "$$$ "))], "doc_id long, text string")
    assert {r["doc_id"]: r["kept"] for r in quality_rules.quality(new, model).collect()} == {1: True, 2: False}
    assert [r["doc_id"] for r in quality_rules.good_documents(new, model).collect()] == [1]
    assert quality_rules.train(empty, labels) is None and quality_rules.quality(empty, None).count() == 0


def test_token_counts_equal_whole_encoding(spark, empty):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["", " ", "  ", "\n", " \n", "a \n b", "tail ", "a  b   c", "<s> </s> x", "▁x ▁", "\x00 a", "日本語 テスト\n新", "ab" * 5000]
    texts = [*odd, None, *(r[1] for r in _rows())]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in token_counts.token_counts(table, path, limit=30).collect():
        text = texts[row["doc_id"]] or ""
        n = len(model.encode(text))
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len(text.encode()), n, n > 30), text[:40]
        prefix = text.encode()[: row["limit_bytes"]].decode()
        assert len(model.encode(prefix)) <= 30 and (row["over_limit"] or prefix == text)
    assert token_counts.token_counts(empty, path).count() == 0


def test_counts_follow_from_the_merges_alone():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counter = token_counts.PrefixCounter(path)
    rng = random.Random(8)
    texts = ["".join(rng.choice("abetinosr     \n-=1😀é") for _ in range(400)) for _ in range(50)]
    texts += [" " * k + "x" for k in range(40)] + ["", "antidisestablishmentarianism 日本語テスト"]
    want = [counter.count(text) for text in texts]
    counter._model = None
    spans, counts = counter.stretches(text_array(pa.array(texts)))
    assert [int(counts[a:b].sum()) for a, b in zip(spans.first[:-1], spans.first[1:])] == want


def test_prefix_counts_equal_encoding_each_prefix(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(6)
    texts = ["", None, " ", "\n a", "ab" * 90, "日本語 テスト\n新 😀", "▁x ▁ <s>", "  two   gaps  \n\n", _text(rng, 30)]
    texts += ["".join(rng.choice("abetino \n-=1😀é") for _ in range(150)) for _ in range(10)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    limits = {r["doc_id"]: r["limit_bytes"] for r in token_counts.token_counts(table, path, limit=20).collect()}
    for doc_id, counts in token_counts.prefix_counts(table, path).collect():
        text = texts[doc_id] or ""
        assert counts == [len(model.encode(text[:k])) for k in range(len(text) + 1)]
        assert limits[doc_id] == len(text[: max(k for k, n in enumerate(counts) if n <= 20)].encode())


def test_language_identification(spark, docs, empty):
    rng = random.Random(2)
    kinds = {"aa": "ka lo mi nu", "bb": "thé çarr üst öl"}
    say = lambda lang: " ".join(rng.choice(kinds[lang].split()) for _ in range(60))
    train = spark.createDataFrame([(say(lang), lang) for lang in kinds for _ in range(60)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language_id.train(train)
    asked = [(k, say(lang), lang) for k, lang in enumerate(["aa", "bb"] * 10)] + [(90, None, "und"), (91, "12 !?", "und"), (92, "", "und")]
    got = language_id.predict(spark.createDataFrame(asked, "doc_id long, text string, lang string"), model).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in got} == {k: lang for k, _, lang in asked}
    assert all(0 <= r["score"] <= 1 for r in got)
    assert language_id.predict(docs, model).count() == docs.count() and language_id.predict(empty, None).count() == 0


def test_secret_spans(spark, empty):
    # made-up credentials
    shared, own = "Zz9" * 10, "Qq7" * 10
    texts = [
        f"😀 password = 'hunter2hunter2' and {own}",
        "secret: token: abcdefghij AKIAABCDEFGHIJKL12",
        f"API_KEY:{'0f' * 20} {shared}",
        f"{shared} token=short",
        None,
        "",
    ]
    rows = spark.createDataFrame([(k, t, f"s{k}") for k, t in enumerate(texts)] + [(None, None, None)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["found"] for r in secrets.secret_spans(rows).collect()}
    spans = {k: [(s["kind"], (texts[k] or "")[s["start"] : s["end"]]) for s in v] for k, v in got.items() if k is not None}
    assert spans == {
        0: [("assign", "password = 'hunter2hunter2"), ("bare", own)],
        1: [("access", "AKIAABCDEFGHIJKL12")],
        2: [("assign", f"API_KEY:{'0f' * 20}"), ("hex", "0f" * 20)],
        3: [],
        4: [],
        5: [],
    }
    assert secrets.secret_spans(empty).count() == 0


def test_benchmark_passages_with_changed_words(spark, docs, empty):
    rng = random.Random(9)
    item = _text(rng, 30, 9000).split()
    changed = [w if k % 11 else "other" for k, w in enumerate(item)]
    rows = [(1, f"{_text(rng, 50)} {' '.join(changed)} {_text(rng, 9)}"), (2, _text(rng, 90)), (3, " ".join(item[:9])), (4, None), (5, "")]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(8, " ".join(item)), (9, "too short"), (10, None)], "item_id long, text string")
    got = [tuple(r) for r in decontamination.benchmark_passages(train, bench).collect()]
    assert got == [(1, 8, 50, 27, 30)]
    assert sorted(r["doc_id"] for r in decontamination.clean_documents(train, bench).collect()) == [2, 3, 4, 5]
    assert decontamination.clean_documents(docs, bench.limit(0)).count() == docs.count()
    assert decontamination.benchmark_passages(empty, bench).count() == 0


def test_masks_meet_every_item_with_half_of_its_words():
    span = max(map(max, decontamination.MASKS))
    most = {(0,) * span: 0}
    for size in range(1, 200):
        after = {}
        for last, equal in most.items():
            for word in (0, 1):
                window = (*last, word)
                if not any(all(window[span - max(mask) + k] for k in mask) for mask in decontamination.MASKS):
                    after[window[1:]] = max(after.get(window[1:], 0), equal + word)
        most = after
        assert size < decontamination.MIN_CHANGED_WORDS or 100 * max(most.values()) < decontamination.MIN_SHARE_PERCENT * size


def test_benchmark_items_with_regular_changes_and_short_ones(spark):
    rng = random.Random(10)
    item = _text(rng, 40, 9000).split()
    fifth = " ".join("other" if k % 5 == 0 else w for k, w in enumerate(item))
    rows = [(1, f"{_text(rng, 30)} {fifth}"), (2, "he said The sky\nis blue"), (3, "the sky is very blue"), (4, "one two three four five six seven")]
    bench = [(1, " ".join(item)), (2, "the sky is blue"), (3, "two three four"), (4, "five six seven eight"), (5, ""), (6, "seven")]
    train, sought = (spark.createDataFrame(r, f"{k} long, text string") for r, k in ((rows, "doc_id"), (bench, "item_id")))
    got = {tuple(r) for r in decontamination.benchmark_passages(train, sought).collect()}
    assert got == {(1, 1, 30, 32, 40), (2, 2, 2, 4, 4), (4, 3, 1, 3, 3), (4, 6, 6, 1, 1)}


def test_benchmark_items_against_every_alignment(spark):
    rng = random.Random(12)
    items = [(k, _text(rng, rng.choice([3, 9, 12, 25]), 40)) for k in range(30)]
    texts = []
    for k in range(120):
        words = _text(rng, rng.randint(0, 60), 40).split()
        item = items[rng.randrange(30)][1].split()
        at = rng.randint(0, len(words))
        words[at:at] = [w if rng.random() < 0.7 else "changed" for w in item]
        texts.append((k, " ".join(w + rng.choice(["", "", ",", ".\n", " -"]) for w in words)))
    plain = lambda text: [w for w in (w.strip(",.-") for w in text.split()) if w]
    want = set()
    for doc_id, text in texts:
        words = plain(text)
        for item_id, item in items:
            item = item.split()
            equal = {
                (sum(words[s + k] == w for k, w in enumerate(item) if 0 <= s + k < len(words)), -max(s, 0))
                for s in range(1 - len(item), len(words))
            }
            best = max(equal, default=(0, 0))
            if 100 * best[0] >= (50 if len(item) >= 10 else 100) * len(item):
                want.add((doc_id, item_id, -best[1], best[0], len(item)))
    train, bench = (spark.createDataFrame(r, f"{k} long, text string") for r, k in ((texts, "doc_id"), (items, "item_id")))
    assert {tuple(r) for r in decontamination.benchmark_passages(train, bench).collect()} == want and len(want) > 60


def test_punctuation_beside_words_does_not_hide_an_item(spark):
    rows = [(1, 'He said: "The sky - is blue." Then'), (2, "the sky is blue-green"), (3, "." * 200_000 + " the sky is blue")]
    bench = [(1, "The sky is blue")]
    train, sought = (spark.createDataFrame(r, f"{k} long, text string") for r, k in ((rows, "doc_id"), (bench, "item_id")))
    assert {r.doc_id for r in decontamination.benchmark_passages(train, sought).collect()} == {1, 3}


def test_aligned_lines(spark, docs, empty):
    line = lambda k: f"line number {k} of many"
    first = [line(k) for k in range(8)]
    later = [line(50), *first[2:5], "}", line(51)]
    rows = [(1, "\n".join(first)), (2, "\n".join(later)), (3, "\n".join(first)), (4, "}\n" + line(60)), (5, None), (6, "")]
    train = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["kept_text"] for r in aligned_lines.without_aligned_lines(train).collect()}
    assert got == {1: rows[0][1], 2: "\n".join([line(50), "}", line(51)]), 3: "", 4: rows[3][1], 5: "", 6: ""}
    assert sorted(r["doc_id"] for r in aligned_lines.documents_without_aligned_lines(train).collect()) == [1, 2, 4, 5, 6]
    assert aligned_lines.without_aligned_lines(docs).count() == docs.count()
    assert aligned_lines.documents_without_aligned_lines(empty).count() == 0


def test_toxic_documents_fail_the_quality_rules(spark):
    # Texts and insults are made up for the test.
    rng = random.Random(9)
    insulting = lambda n: f"{_text(rng, n)} {rng.choice(['Blockhead', 'nitwits'])} {_text(rng, n)}"
    low = [(k, _text(rng, 200).replace(" ", "$$$ "), 0, 0) for k in range(60)]
    clean = [(100 + k, _text(rng, 200), 1, 0) for k in range(200)]
    toxic = [(400 + k, insulting(100), 1, 1) for k in range(60)]
    known = spark.createDataFrame(low + clean + toxic, "doc_id long, text string, quality int, toxic int")
    model = quality_rules.train(known.select("doc_id", "text"), known.drop("text"))
    new = [(k, insulting(150) if k % 2 else _text(rng, 300)) for k in range(40)]
    judged = quality_rules.quality(spark.createDataFrame(new, "doc_id long, text string"), model).collect()
    assert {r["doc_id"] for r in judged if r["kept"]} == set(range(0, 40, 2))


def test_labels_do_not_clash_with_columns_of_documents(spark):
    rows = [(k, "some words " * 30, 1, "x", 2.5) for k in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, good string, labelled_id double")
    labels = spark.createDataFrame([(k, k % 2, 0) for k in range(8)], "doc_id long, quality int, toxic int")
    assert quality_rules.quality(docs, quality_rules.train(docs, labels)).count() == 8


def test_a_value_in_very_many_repositories_of_one_owner_is_copied(spark):
    # Credentials are made up for the test.
    rows = [(k, "password = Abcdefgh12345" if k else "password = Zyxwvuts98765", "one owner") for k in range(30)]
    found = secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id > 0, r.n_live, r.n_copied) for r in found} == {(False, 1, 0), (True, 0, 1)}


def test_drawn_blocks_meet_their_target():
    rng = np.random.default_rng(3)
    for _ in range(300):
        sizes = np.append(rng.integers(1, 400, rng.integers(8, 60)), 0)
        target = rng.uniform(0.2, 2) * sizes.sum()
        drawn = mixing._drawn_blocks(sizes, target, rng)
        assert abs(sizes[drawn].sum() - target) <= 0.03 * target
        assert np.bincount(drawn).max() <= 2
    assert np.bincount(mixing._drawn_blocks(sizes, 2.0 * sizes.sum(), rng)).tolist() == [2] * len(sizes)


def test_widely_copied_lines_go_beside_rarer_ones(spark):
    notice, rare = "a notice that very many documents hold", "a line that only two documents hold"
    rows = [(k, f"{notice}\nown line number {k} of many") for k in range(30)]
    rows += [(30, f"{rare}\nthe first holder of it"), (31, f"{notice}\nsome words of its own\n{rare}")]
    got = aligned_lines.without_aligned_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r["doc_id"]: r["kept_text"] for r in got.collect()}[31] == "some words of its own"


def test_blocks_of_short_lines_go(spark):
    table = "\n".join(f"x{k} = {k}" for k in range(200))
    rows = [(1, f"first text with its words\n{table}"), (2, f"{table}\nsecond text with its words"), (3, "x7 = 7\nthird"), (4, "x7 = 7")]
    got = aligned_lines.without_aligned_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["kept_text"] for r in got} == dict(rows) | {2: "second text with its words"}


def test_blocks_without_a_unique_line_are_aligned():
    y, p, q, z, x, v = 1, 3, 5, 7, 9, 11
    assert aligned_lines.common_blocks([y, p, q, z], [x, p, q, v, p, q]) in ([1, 2], [4, 5])
    assert aligned_lines.common_blocks([y, p, q, p, q, z], [x, p, q, v, p, q, x]) == [1, 2, 4, 5]
    rng = random.Random(8)
    for _ in range(200):
        a, b = ([2 * rng.randrange(4) + 1 for _ in range(rng.randrange(12))] for _ in range(2))
        lengths = [0] * (len(b) + 1)
        for line in a:
            before = lengths[:]
            for k, other in enumerate(b):
                lengths[k + 1] = before[k] + 1 if line == other else max(before[k + 1], lengths[k])
        found = aligned_lines._common_subsequence(a, b)
        rest = iter(a)
        assert len(set(found)) == lengths[-1] and all(b[k] in rest for k in found)


def test_mix_meets_its_targets(spark, docs, empty):
    targets = mixing.target_sizes(np.array([100, 10, 0]), np.array([1.0, 3.0, 2.0]), 165.0)
    assert np.allclose(targets, [145, 20, 0])
    rng = random.Random(4)
    rows = [(k, _text(rng, rng.randrange(1, 60)), f"s{k % 4}" if k % 4 else None) for k in range(900)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(table, shards=8).toPandas()
    assert len(plan) == 900 and plan.shards.map(len).max() <= 2
    taken = (plan["size"] * plan.shards.map(len)).groupby([plan.target, plan.source_size]).sum()
    assert all(abs(t - n) <= 0.02 * t for (t, _), n in taken.items())
    assert plan.equals(mixing.mix_plan(table, shards=8).toPandas())
    mixed = mixing.mixed(table, shards=8)
    assert mixed.count() == plan.shards.map(len).sum() and mixed.columns == [*table.columns, "mix_shard"]
    assert mixing.mix_plan(docs).count() == docs.count() and mixing.mixed(empty).count() == 0


def test_resampling_prefers_good_documents(spark, docs, empty, labels):
    rng = random.Random(6)
    rows = [(k, _text(rng, 80, 50) if k % 2 else "junk " * 40 + _text(rng, 9, 9000)) for k in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(k, k % 2, 0) for k in range(100)], "doc_id long, quality int, toxic int")
    kept = [r["doc_id"] for r in resampling.resampled(table, known).collect() if r["kept"]]
    assert len(kept) == 200 and sum(k % 2 for k in kept) >= 190
    assert resampling.resampled(docs, labels).count() == docs.count()
    assert resampling.resampled(docs, labels.limit(0)).where("kept").count() == docs.count()
    assert resampling.resampled(empty, labels).count() == 0
