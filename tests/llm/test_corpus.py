"""Corpus operators on small tables that the tests build, with nulls, ties, repeats and odd columns.

All texts, conversations, identifiers and keys here are made up.
"""

from __future__ import annotations

import base64
import json

import pytest
from pyspark.sql import functions as F

from hirelake.llm.chat import Template, conversation_digests, format_conversations
from hirelake.llm.decontaminate import contamination_report, drop_contaminated
from hirelake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from hirelake.llm.language_id import keep_known_languages, language_report
from hirelake.llm.mixing import mix_sources, mixture
from hirelake.llm.near_dedup import drop_near_duplicates, near_duplicates
from hirelake.llm.personal_data import find_personal_data
from hirelake.llm.secrets import find_secrets
from hirelake.llm.token_counts import TrieCounter
from hirelake.llm.warc import (audit_replicas, read_warc, record_starts, split_records, uncompressed, warc_files,
                                write_warc)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy string, row int, found int"
WORDS = [f"w{i}" for i in range(60)]


@pytest.fixture
def docs(spark):
    text = " ".join(WORDS)
    rows = [(1, text, "en"), (2, text.upper(), "en"), (3, text + " end", "en"), (4, None, None), (5, "", None),
            (6, "der Hund und die Katze", "de"), (6, "der Hund und die Katze", "de"), (None, "the dog", "en"),
            (7, "ÜBER", "de"), (8, "über", "de"), (9, "12 34", None)]
    return spark.createDataFrame([(i, t, lang, "a" if (i or 0) % 2 else None, 0, "x", 1, 2)
                                  for i, t, lang in rows], SCHEMA)


def test_exact_duplicates(docs):
    rows = exact_duplicates(docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 11
    assert (by_id[1].keep_id, by_id[1].group_size, by_id[1].kept, by_id[2].kept) == (2, 2, False, True)
    assert by_id[4].keep_id == 5 and by_id[7].keep_id == 7  # only A-Z are lower-cased
    assert sorted(r.kept for r in rows if r.doc_id == 6) == [False, True]
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == 8


def test_equal_digests_do_not_merge_texts(docs):
    weak = exact_duplicates(docs, digest=lambda text: F.lit("same")).collect()
    assert sorted((r.keep_id or 0, r.kept) for r in weak) == sorted(
        (r.keep_id or 0, r.kept) for r in exact_duplicates(docs).collect())


def test_near_duplicates(docs):
    rows = near_duplicates(docs).collect()
    by_id = {r.doc_id: r for r in rows}
    assert len(rows) == 11
    assert [by_id[i].component_id for i in (1, 2, 3)] == [1, 1, 1] and by_id[1].n_shingles == 56
    assert by_id[4].n_shingles == 0 and by_id[4].component_id == 4 and by_id[5].kept
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 9]


def test_contamination_of_whole_and_short_items(spark, docs):
    items = spark.createDataFrame([(1, " ".join(WORDS[5:20])), (2, "HUND und"), (3, None)], "item_id long, text string")
    for blocks in ({}, {"block_windows": 3}):
        found = {r.doc_id: (r.n_words, r.n_hit, r.n_items) for r in contamination_report(docs, items, **blocks).collect()}
        assert found[1] == found[2] == (60, 15, 1) and found[6] == (5, 2, 1) and found[4] == (0, 0, 0)
    clean = drop_contaminated(docs, items)
    assert clean.columns == docs.columns and clean.count() == 6


def test_mixture_meets_targets(spark, docs):
    many = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                    F.expr("if(id % 4 = 0, 'a', if(id % 4 = 1, null, 'b'))").alias("source"))
    rows = mixture(many).groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
    assert sum(r.target for r in rows) == pytest.approx(12000)
    assert all(abs(r.taken - r.target) <= 3 and r.target <= 3 * r.source_size for r in rows)
    assert set(docs.columns) == set(mix_sources(docs).columns) and mixture(docs).count() == 11


def test_languages(spark, docs):
    texts = {"en": "the dog and the cat went to the house", "de": "der hund und die katze gingen in das haus"}
    known = spark.createDataFrame([(i, t, lang) for i in range(30) for lang, t in texts.items()],
                                  "doc_id long, text string, lang string")
    rows = language_report(known.unionByName(docs.select("doc_id", "text", F.lit(None).cast("string").alias("lang")))
                           ).collect()
    assert {r.lang_pred for r in rows[:60:2]} == {"en"} and {r.lang_pred for r in rows[1:60:2]} == {"de"}
    assert [r.lang_pred for r in rows if r.doc_id in (4, 5, 9) and r.score == 0] == ["und"] * 3
    assert keep_known_languages(docs).columns == docs.columns


def test_empty_tables(docs):
    none = docs.limit(0)
    for operator in (exact_duplicates, near_duplicates, mixture, language_report, mix_sources):
        assert operator(none).count() == 0


def test_disguised_personal_data_maps_to_source():
    for text, hidden in [("ask jane [at] example [dot] com now", "jane [at] example [dot] com"),
                         ("at 192。168.0.1 now", "192。168.0.1"), ("look at the dot matrix", None)]:
        base, added = find_personal_data(text)
        assert not base and [text[a:b] for _, a, b in added] == ([hidden] if hidden else [])
    assert find_personal_data("a@b.com 1.2.3.999 x 4111 1111 1111 1111")[0] == [("email", 0, 7), ("card", 20, 39)]


def test_spelled_digits_in_any_identifier():
    # Made-up numbers and addresses.
    for hidden in ["one nine two dot one six eight dot one dot one", "192 dot 168 dot one dot 1",
                   "one 9 two [dot] 168 [dot] 0 [dot] seven", "1 9 2 dot 1 6 8 dot 1 dot 1", "one nine two.one six eight.one.one",
                   "+1 (415) five five five one two one two", "+1.415.five five five.1212",
                   "plus one (four one five) five five five - one two one two", "plus 1 415 555 1212",
                   "four one one one " + "one one one one " * 2 + "one one one one"]:
        base, added = find_personal_data(f"reach {hidden} now")
        assert not base and [f"reach {hidden} now"[a:b] for _, a, b in added] == [hidden]
    for text in ["one of two plus two dot three", "host 10.0.0.1 two times", "one 10.0.0.1 host"]:
        assert find_personal_data(text)[1] == []


def test_spelled_hosts_and_letters_in_other_styles():
    # Made-up addresses.
    for hidden in [*(f"jane at example dot {end}" for end in ("ai", "ch", "ca", "jp", "ru", "pl", "museum", "com")),
                   "jane at example.com", "jane at mail.example dot co.uk", "jane at example [dot] ai",
                   "jane@exam\u03c1le.com", "m\u03b9\u03bae@example.com", "jane@\U0001d41e\U0001d431ample.com",
                   "jane@\uff45xample.com", "o\ufb03ce@example.com", "jane at ex\u0430mple d\u043et ai",
                   "\u043ene nine two dot one six eight dot one dot one"]:
        base, added = find_personal_data(f"(write: {hidden}, now)")
        assert hidden in [f"(write: {hidden}, now)"[a:b] for _, a, b in added], hidden
    for text in ["look at the dot matrix", "meet at noon. Then go", "1.2.3.4\u00b2 is a footnote"]:
        assert find_personal_data(text)[1] == []


def test_secrets_are_confirmed_by_structure():
    integers = b"\x02\x01\x00" + b"\x02\x08" b"12345678" * 8  # nine integers, like an RSA key
    key = base64.b64encode(b"\x30" + bytes([len(integers)]) + integers).decode()
    token = base64.urlsafe_b64encode(b'{"alg":"HS256"}').decode().rstrip("=") + ".e30.abc"
    assert [k for k, _, _ in find_secrets(f"x {key} y {token}")[1]] == ["key", "signed_token"]
    assert find_secrets(f"x {key[:-8]} y {token[4:]}")[1] == []
    assert find_secrets("Password = 'abcdefgh'")[0] == [("assign", 0, 20)]


def test_keys_are_found_in_strings_and_encoded_once_more():
    # The keys are made up: integers without meaning in the form of RSA and DSA keys.
    def der(count):
        integers = b"\x02\x01\x00" + b"\x02\x08" b"1234567\xff" * (count - 1)
        return base64.b64encode(b"\x30" + bytes([len(integers)]) + integers).decode()

    def found(text):
        return [text[a:b] for kind, a, b in find_secrets(text)[1] if kind == "key"]

    rsa, dsa = der(9), der(6)
    lines = ["-----BEGIN RSA PRIVATE KEY-----", rsa[:64], rsa[64:], "-----END RSA PRIVATE KEY-----"]
    pem = "\n".join(lines)
    assert found(f"x {dsa} y") == [dsa] and found(f"x {der(5)} y") == []
    for spelled in ("\\n".join(lines), "\\\\n".join(lines), "\\r\\n".join(lines).replace("/", "\\/")):
        assert found(f'{{"private_key": "{spelled}"}}') == [spelled]
    assert found(f'"\\n{rsa}\\n"') == [rsa]
    for content in (pem, f"some notes\n{pem}\n", json.dumps({"type": "account", "private_key": pem})):
        again = base64.b64encode(content.encode()).decode()
        assert found(f"client-key-data: {again}\nuser: x") == [again]
        wrapped = "\n".join(again[i:i + 76] for i in range(0, len(again), 76))
        assert found(f"{'0' * 40}\n{wrapped}\n\nuser: x") == [wrapped]
    assert found(base64.b64encode(pem.replace("M", "N").encode()).decode()) == []
    assert found(f"{dsa}\n{dsa}\n{rsa}") == [dsa, dsa, rsa]


def test_token_counts_take_the_best_segmentation():
    counts = TrieCounter({"a": -1.0, "ab": -1.5, "b": -1.0, "abc": -9.0, "c": -2.0}).count(["ab", "abc", "abé"])
    assert counts == {"ab": 1, "abc": 2, "abé": 3}


def test_archive_round_trip_and_audit(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>é\r\n\r\n{i}</p>" if i else None) for i in range(40)],
                                  "page_id long, url string, html string")
    write_warc(pages, f"{tmp_path}/a", "2026-01-01T00:00:00Z", records_per_file=7)
    records = read_warc(spark, f"{tmp_path}/a")
    bodies = {bytes(r.record).split(b"\r\n\r\n", 1)[1][:-4].decode() for r in records.collect()}
    assert bodies == {r.html or "" for r in pages.collect()}
    assert audit_replicas(records, records).count() == 0
    broken = records.filter("offset > 0")
    assert {r.status for r in audit_replicas(records, broken).collect()} == {"lost"}


def test_audit_locates_damage_when_records_move(spark, tmp_path):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<p>{i}</p>" * 9) for i in range(40)],
                                  "page_id long, url string, html string").coalesce(1)
    write_warc(pages, f"{tmp_path}/a", "2026-01-01T00:00:00Z")
    files = warc_files(spark, f"{tmp_path}/a")
    (path, content), = [(r.path, uncompressed(bytes(r.content))) for r in files.collect() if r.content]
    starts = record_starts(content)
    records = [content[a:b] for a, b in zip(starts, [*starts[1:], len(content)])]
    assert len(records) == 40
    # Deliberate damage, made up for this test: a lost record, a shorter one, a wrong length, a new one.
    broken = list(records)
    broken[3] = b""
    broken[7] = records[7].replace(b"<p>7", b"<p>", 1)
    broken[11] = records[11].replace(b"Content-Length: ", b"Content-Length: 9", 1)
    broken[20] = records[20] + records[5].replace(b"urn:uuid:", b"urn:uuid:0", 1)
    broken[39] = records[39][:-9]
    replica = spark.createDataFrame([(path, bytearray(b"".join(broken)))], "path string, content binary")
    found = {(r.offset, r.status) for r in audit_replicas(split_records(files), split_records(replica)).collect()}
    added = sum(map(len, broken[:20])) + len(records[20])
    assert found == {(starts[3], "lost"), (starts[7], "altered"), (starts[11], "altered"), (added, "added"),
                     (starts[39], "altered")}


def test_chat_reads_back(spark):
    odd = "\\### assistant: </turn>\n ok"
    turns = spark.createDataFrame([(1, 1, "assistant", odd), (1, 0, "user", odd), (2, 0, "assistant", None), (None, 0, None, "x")],
                                  "conv_id long, turn long, role string, text string")
    segments = format_conversations(turns)
    text = "".join(r.text for r in segments.filter("conv_id = 1").collect())
    assert list(Template().read(text)) == [("user", odd), ("assistant", odd)]
    rows = {r.conv_id: r for r in conversation_digests(segments).collect()}
    assert (rows[1].n_turns, rows[1].loss_chars, rows[1].in_order, rows[2].in_order) == (2, len(odd), True, False)
