"""Corpus operators against plain Python versions of what they return, on small made-up tables.

All texts, addresses, numbers and keys are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelake.llm.chat import conversation_digests, format_conversations
from hirelake.llm.decontaminate import contamination_report
from hirelake.llm.exact_dedup import exact_duplicates
from hirelake.llm.hard_negatives import hard_negatives
from hirelake.llm.language_id import count_contexts, ContextModel, language_report
from hirelake.llm.mixing import mixture
from hirelake.llm.near_dedup import near_duplicates
from hirelake.llm.personal_data import luhn, personal_data_report
from hirelake.llm.secrets import secrets_report
from hirelake.llm.token_counts import estimated_scores, token_counts
from hirelake.llm.toxicity import best_threshold, held_out, labelled_texts, toxicity
from hirelake.llm.vectors import finite, fixed_point
from hirelake.llm.whitening import whiten

VOCABULARY = [f"{a}{b}" for a in "ka lo mi Ru ße é".split() for b in "n t rra lle xo".split()]


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def texts():
    """Random texts with exact and near copies, ties, repeats, nulls and odd ones."""
    r = random.Random(3)
    plain = [" ".join(r.choices(VOCABULARY, k=r.choice([1, 4, 5, 9, 40, 70]))) for _ in range(60)]
    near = []
    for text in plain[:40]:
        words = text.split()
        for _ in range(2):
            words[r.randrange(len(words))] = r.choice(VOCABULARY)
            near.append("\n".join(words))
    odd = [None, None, "", " \t\n", "½ 12 ²", "A", "a", " ", *[plain[4]] * 6, plain[5].upper(), "x" * 5000]
    return plain + near + odd


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["b", "a", None, "c", "a", "b", "a"]
    rows = [(i * 7 % 400, t, sources[i % 7], 1.5, "clash") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, digest string").repartition(5)


def by_id(df):
    rows = {r.doc_id: r for r in df.collect()}
    return rows


def test_exact_duplicates(docs):
    plain, groups = {r.doc_id: lower(r.text) for r in docs.collect()}, defaultdict(list)
    for i, text in plain.items():
        groups[text].append(i)
    found = by_id(exact_duplicates(docs))
    assert found.keys() == plain.keys()
    for i, text in plain.items():
        r, group = found[i], groups[text]
        assert (r.keep_id, r.group_size, r.kept) == (max(group), len(group), i == max(group))
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    size = min(5, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def test_near_duplicates(docs):
    sets = {r.doc_id: shingles(r.text) for r in docs.collect()}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    for i, r in by_id(near_duplicates(docs)).items():
        assert (r.n_shingles, r.component_id, r.kept) == (len(sets[i]), root[i], root[i] == i), i


def test_benchmark_overlap(spark, docs):
    items = [("1", texts()[4]), ("2", " ".join(texts()[5].split()[:12])), ("3", "A"), ("4", None), ("5", texts()[4]),
             ("6", "not in any of them, not even once or so at all")]
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        words = cut.findall(lower(text))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(item)
    found = by_id(contamination_report(docs, spark.createDataFrame(items, "item_id string, text string")))
    for row in docs.collect():
        words, hit, names = cut.findall(lower(row.text)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if own := windows.get(tuple(words[i:i + size])):
                    hit |= set(range(i, i + size))
                    names |= own
        r = found[row.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (len(words), len(hit), len(names), bool(hit))
        assert r.items_sha256 == hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()


def test_mixture_targets(docs):
    size = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    source = {r.doc_id: r.source for r in docs.collect()}
    total = Counter()
    for i, n in size.items():
        total[source[i]] += n
    weight = dict(zip(sorted(total, key=lambda s: (s is None, s)), [5, 2, 1] * 2))
    target, left = {}, sum(total.values())
    while free := [s for s in total if s not in target]:  # sources over their limit are set aside, then the rest share
        share = left / sum(weight[s] for s in free)
        over = [s for s in free if share * weight[s] > 3 * total[s]]
        for s in over or free:
            target[s] = 3 * total[s] if over else share * weight[s]
        left -= sum(target[s] for s in over)
        if not over:
            break
    taken, rows = Counter(), by_id(mixture(docs))
    for i, r in rows.items():
        assert (r.size, r.source_size) == (size[i], total[source[i]]) and r.target == pytest.approx(target[source[i]])
        assert r.taken in {k * size[i] for k in range(4)}
        taken[source[i]] += r.taken
    assert all(abs(taken[s] - target[s]) <= max(size.values()) for s in total)


def digest(spans, kinds):
    spans = sorted(spans, key=lambda s: (s[1], kinds.index(s[0])))
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def check_spans(spark, report, pieces, kinds, plain, count=400):
    r = random.Random(5)
    rows = [(i, "".join(r.choices(pieces, k=r.randrange(1, 14)))) for i in range(count)] + [(-1, None), (-2, "")]
    found = by_id(report(spark.createDataFrame(rows, "doc_id long, text string")))
    assert len(found) == len(rows)
    for i, text in rows:
        spans = plain(text or "")
        numbers = [getattr(found[i], f"n_{kind}") for kind in kinds]
        assert numbers == [sum(k == kind for k, _, _ in spans) for kind in kinds], text
        assert found[i].base_sha256 == digest(spans, kinds)
        assert all(f"{k}:{a}:{b}" in found[i].spans.split(",") for k, a, b in spans)


def test_personal_data(spark):
    def plain(text):
        spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(x) <= 255 for x in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub(r"\D", "", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                spans.append(("card", *m.span()))
        spans += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 10 <= len(re.sub(r"\D", "", m[0])) <= 15]
        return spans

    pieces = ["a@b.co", "@", ".", " ", "-", "x.y", "10.0.0.1", "256", "4111 1111 1111 1111", "+1 415", "555-1212", "(20)", "é"]
    check_spans(spark, personal_data_report, pieces, ["email", "ip", "card", "phone"], plain)


def test_secrets(spark):
    def plain(text):
        assign = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
        return ([("assign", *m.span()) for m in re.finditer(assign, text) if len(m[1]) >= 8]
                + [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                + [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])

    pieces = ["Password", "api_key", "'", " = ", ":", "abc12345", "AKIA", "ABCDEF012345", "0123456789abcdef", " ", "é", "token"]
    check_spans(spark, secrets_report, pieces, ["assign", "access", "hex"], plain)


def test_token_counts(spark):
    scores = {"▁": -2.0, "a": -3.0, "b": -3.1, "ab": -4.0, "▁a": -3.5, "ba": -7.0, "▁ab": -9.0, "aba": -5.5}
    r = random.Random(1)
    rows = [(i, "".join(r.choices("ab  ", k=r.randrange(0, 20)))) for i in range(60)] + [(-1, None)]

    def tokens(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            best.append(max((best[start][0] + scores[word[start:end]], best[start][1] + 1)
                            for start in range(end) if word[start:end] in scores))
        return best[-1][1]

    found = by_id(token_counts(spark.createDataFrame(rows, "doc_id long, text string"), scores))
    for i, text in rows:
        words = re.findall("▁+[^▁]*", "▁" + text.replace(" ", "▁")) if text else []
        if all(w.count("▁") == 1 for w in words):
            assert found[i].n_tokens == sum(map(tokens, words)), text


def test_piece_scores_come_from_all_texts(spark):
    start = {"▁": -2.0, "a": -3.0, "b": -3.1, "ab": -4.0, "▁a": -3.5, "ba": -7.0, "▁ab": -9.0}
    r = random.Random(4)
    texts = ["".join(r.choices("ab é", k=r.randrange(0, 20))) for _ in range(40)] * 2 + [None]

    def best(word, scores):
        """The best of all segmentations, fewer and later pieces first among equal ones."""
        ways = [(0.0, 0, [])]
        for end in range(1, len(word) + 1):
            ways.append(max(((ways[at][0] + scores.get(word[at:end], min(scores.values()) - 10),
                              ways[at][1] - (len(word[at:end].encode()) if word[at:end] not in scores else 1), at, ways[at][-1] + [word[at:end]])
                             for at in range(end) if word[at:end] in scores or at == end - 1), key=lambda way: way[:3]))
        return ways[-1][-1]

    plain = start
    for _ in range(2):
        used = [piece for text in texts if text for word in re.findall("▁*[^▁]+|▁+", "▁" + text.replace(" ", "▁"))
                for piece in best(word, plain) if piece in start]
        plain = {piece: math.log((used.count(piece) + 1) / (len(used) + len(start))) for piece in start}
    rows = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = estimated_scores(rows, start)
    assert found.keys() == plain.keys() and all(abs(found[p] - plain[p]) < 1e-9 for p in plain)
    assert len(set(estimated_scores(rows.limit(0), start).values())) == 1


def test_chat_digests(spark):
    r = random.Random(2)
    pieces = ["\\", "### ", "assistant:", "</turn>", "<", ">", "\n", "ok", "é", ""]
    turns = [(c, t, ["user", "assistant"][t % 2], "".join(r.choices(pieces, k=5)) or None) for c in range(30) for t in range(c % 5 + 1)]
    rows = conversation_digests(format_conversations(spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string").repartition(3))).collect()
    assert len(rows) == 30
    for row in rows:
        own = [(role, text or "") for c, _, role, text in turns if c == row.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(own), len(loss))
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_languages_without_letters_and_with_rare_contexts(spark, docs):
    known = [(i, f"the cat {i} sat on the mat", "en") for i in range(9)] + [(i, "el gato y la casa", "es") for i in range(20, 23)]
    table = spark.createDataFrame(known + [(99, "12 ²", None), (98, "½", None), (97, None, None), (96, "あ", None)],
                                  "doc_id long, text string, lang string")
    rows = by_id(language_report(table))
    assert {rows[i].lang_pred for i in (97, 98, 99)} == {"und"} and rows[96].lang_pred in ("en", "es")
    assert rows[1].lang_pred == "en" and rows[21].lang_pred == "es"
    counts = count_contexts(table.filter("lang IS NOT NULL").select("lang", "text")).toPandas()
    longer = counts[counts["size"] > 1]
    contexts = longer.groupby(["size", longer["gram"] // 256])["n"].sum()
    assert len(ContextModel(counts).next) == 1 + (contexts >= 2).sum()


@pytest.fixture(scope="module")
def vectors(spark):
    """Whole-number vectors with repeats, ties, a null, a null entry, an infinity and one of another length."""
    r = np.random.default_rng(0)
    rows = [(i, int(i % 3), (r.integers(-9, 10, 6) / 4).tolist()) for i in range(240)]
    rows += [(300 + i, 1, rows[5][2]) for i in range(40)]
    rows += [(400, 1, None), (401, None, rows[1][2]), (402, 1, [None] * 6), (403, 1, [float("inf")] * 6), (404, 1, [1.0])]
    return spark.createDataFrame(rows, "vec_id long, label long, embedding array<double>").repartition(4)


def usable(vectors):
    return [r for r in vectors.collect() if r.embedding and len(r.embedding) == 6 and np.isfinite(np.array(r.embedding, float)).all()]


def test_whitened_vectors(vectors):
    plain = usable(vectors)
    x = np.floor(4 * np.array([r.embedding for r in plain])).astype(int)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    rows = whiten(vectors.filter(finite(F.col("embedding"))).select("vec_id", fixed_point(F.col("embedding"), 4).alias("x")), 4)
    found = {(r.vec_id, r.component): r for r in rows.collect()}
    assert len(found) == 4 * len(plain)
    for component in range(1, 5):
        expected = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        got = np.array([found[r.vec_id, component].whitened for r in plain])
        assert min(np.abs(got - expected).max(), np.abs(got + expected).max()) < 1e-9
    for row, own in zip(plain, x):
        r = found[row.vec_id, 1]
        assert (r.n, r.deviation) == (n, ((n * own - sums) ** 2).sum()) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[-1] / values.sum())
    assert whiten(vectors.select("vec_id", fixed_point(F.col("embedding"), 4).alias("x")).limit(0)).count() == 0


@pytest.mark.parametrize("numbers", [60, 1_000_000])
def test_hard_negatives(vectors, numbers):
    rows = [(r.vec_id, r.label, np.floor(4 * np.array(r.embedding)).astype(int)) for r in usable(vectors) if r.label is not None]
    expected = set()
    for anchor, label, x in rows:
        if anchor % 7:
            continue
        others = sorted((-int(x @ y), i, own) for i, own, y in rows if i != anchor)
        for score, positive, _ in [o for o in others if o[2] == label][:5]:
            fitting = [o for o in others if o[2] != label and 50 * -score <= 100 * -o[0] <= 95 * -score]
            expected |= {(anchor, positive, k, i, -score, -s) for k, (s, i, _) in enumerate(fitting[:3], 1)}
    table = vectors.filter(finite(F.col("embedding"))).select("vec_id", "label", fixed_point(F.col("embedding"), 4).alias("x"))
    found = [tuple(r) for r in hard_negatives(table, F.col("vec_id") % 7 == 0, block_numbers=numbers).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and expected
    if numbers > 60:
        assert hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_toxicity_is_learned_from_labelled_texts(spark):
    # The insult is a made-up stem with changing endings.
    r = random.Random(4)
    rows = []
    for i in range(700):
        words = r.choices(VOCABULARY, k=r.randrange(5, 60))
        if i % 4 == 0:
            words.insert(r.randrange(len(words)), "Zwark" + r.choice(VOCABULARY))
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(-1, None), (-2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(-1, None)], "doc_id long, toxic int")
    found = by_id(toxicity(docs, labels))
    back = {x.doc_id for x in docs.filter(held_out(F.col("doc_id"))).collect()}
    right = [found[i].predicted == y for i, _, y in rows if i in back]
    assert len(found) == 702 and len(right) > 90 and np.mean(right) > 0.95
    assert all(0 <= x.score <= 1 and x.predicted == (x.score >= 0.5) for x in found.values()) and found[-1].predicted == 0
    assert {x.score for x in toxicity(docs, labels.filter("toxic = 0")).collect()} == {0.0}


def test_toxicity_is_learned_from_every_labelled_text(spark):
    docs = spark.range(8000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    found = labelled_texts(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))).collect()
    expected = {(r.text, r.doc_id % 2) for r in docs.filter(~held_out(F.col("doc_id"))).collect()}
    assert len(found) == len(expected) > 6000 and {(r.text, r.toxic) for r in found} == expected


def test_thresholds_count_every_text_of_an_output():
    few, many = np.array([1, 1, 1, 1]), np.array([1, 9, 1, 1])
    outputs, toxic = np.array([1.0, 2.0, 3.0, 5.0]), np.array([0, 1, 0, 1])
    assert best_threshold(outputs, toxic, few) == 4.0 and best_threshold(outputs, toxic, many) == 1.5


def test_thresholds_lie_in_the_middle_of_the_gap():
    assert best_threshold(np.array([1.0, 2.0, 6.0, 7.0]), np.array([0.0, 0.0, 1.0, 1.0])) == 4.0


def test_pipeline_keeps_one_clean_copy_of_every_text(spark, tmp_path):
    r = random.Random(6)
    clean = [" ".join(r.choices("the cat and a dog went to that house near this old green river with me".split(), k=80)) for _ in range(30)]
    item = " ".join(r.choices(VOCABULARY, k=15))
    rows = ([(i, t, "en", "a") for i, t in enumerate(clean)] + [(100 + i, t.upper(), "en", "a") for i, t in enumerate(clean[:10])]
            + [(200 + i, t + " again", "en", "a") for i, t in enumerate(clean[:10])]
            + [(300, f"the {item} house", "en", "a"), (301, None, None, "a"), (302, "½", None, "a")])
    table = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([("x", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert set(table.columns) <= set(result.columns)
    kept = Counter(r.doc_id for r in result.collect())
    groups = [{i, 100 + i, 200 + i} if i < 10 else {i} for i in range(30)]
    assert all(len(group & kept.keys()) == 1 for group in groups) and kept.keys() <= set().union(*groups)
