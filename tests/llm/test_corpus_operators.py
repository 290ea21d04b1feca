"""Each corpus operator against a direct version of its rule, on small tables with odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gridcost.llm import cross_entropy
from gridcost.llm.components import connected_components, fewer_links
from gridcost.llm.cross_entropy import loss_differences
from gridcost.llm.decontamination import benchmark_hits
from gridcost.llm.license_notices import find_notices
from gridcost.llm.line_dedup import drop_shared_lines
from gridcost.llm.near_duplicates import near_duplicate_classes
from gridcost.llm.pseudonyms import pseudonymise
from gridcost.llm.quality import COMMON_WORDS, drop_low_quality, judge_quality
from gridcost.llm.queries import license_labels
from gridcost.llm.repeated_passages import drop_repeated_passages
from gridcost.llm.source_mix import block_positions, interleave_sources
from gridcost.llm.warc import archive_pages, read_archives

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, kept string, n long"


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def made_up_texts() -> list[str | None]:
    """Invented texts: near copies, shared lines and passages, repeats, and odd ones."""
    rng = random.Random(5)
    vocabulary = [f"{a}{b}" for a in ("Ka", "lo", "mé", "ti", "Zu") for b in ("na", "r", "sse", "v", "ß")]
    some = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, line = some(45), "  The same footer stands under every one of these texts  "
    out: list[str | None] = [None, "", " \n\t ", "one", "one", "ONE two three", "x" * 5000, "a\n\n\nb", "\n"]
    for i in range(40):
        base = some(rng.choice([4, 5, 6, 9, 14, 30, 80, 200]))
        out.append(" ".join(base))
        if i % 3 == 0:
            base[rng.randrange(len(base))] = "changed"
            out.append(" ".join(base))
        if i % 4 == 0:
            out.append(" ".join(some(20) + passage + some(i)) + "\n" + line + "\n" + " ".join(base))
        if i % 10 == 0:
            out.append("\n".join([" ".join(passage), line.upper(), line, " ".join(some(3)) + "\v\f\r"]))
    out.append(" ".join(some(12_000)))
    return out


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    return dict(enumerate(made_up_texts()))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None, "xx"][i % 3], ["a", "a", "b", None][i % 4], "clash", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicate_classes(docs, texts, none):
    sets = {}
    for i, t in texts.items():
        w = words((t or "").translate(LOWER))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def top(i):
        return i if parent[i] == i else top(parent[i])

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = top(i), top(j)
                parent[max(a, b)] = min(a, b)
    got = near_duplicate_classes(docs.union(docs.limit(5))).collect()
    assert sorted(map(tuple, got)) == [(i, len(s), top(i)) for i, s in sorted(sets.items())]
    assert near_duplicate_classes(none).isEmpty()


def test_copies_with_the_same_id_leave_one_row(spark, docs):
    once = corpus_pipeline.near_duplicates(spark, docs, "").collect()
    twice = corpus_pipeline.near_duplicates(spark, docs.union(docs), "").collect()
    assert sorted(r.doc_id for r in twice) == sorted(r.doc_id for r in once)


def test_quality_counts_and_verdicts(docs, texts, none):
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert got.keys() == texts.keys()
    for i, t in texts.items():
        w, seen, covered = words(t), defaultdict(list), set()
        for k in range(len(w) - 7):
            seen[tuple(w[k : k + 8])].append(k)
        for places in seen.values():
            if len(places) > 1:
                covered.update(*(range(k, k + 8) for k in places))
        lines = [x for x in (t or "").split("\n") if words(x)]
        counts = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(covered))
        failed = len(w) < 20 or 100 * len(covered) > 30 * len(w)
        assert tuple(got[i])[1:7] == (*counts, failed)
        assert not (failed and got[i].kept)
    assert drop_low_quality(docs).count() == sum(r.kept for r in got.values())
    assert judge_quality(none).isEmpty()


def test_texts_without_common_words_are_dropped(spark):
    rng = random.Random(3)
    rows = []
    for lang, common in COMMON_WORDS.items():
        for i in range(12):
            text = ["".join(rng.choices("bcdfghklmnprstvz", k=6)) for _ in range(100)]
            if i:  # a sixth of the words, the first ones more often
                text[:17] = common[:4] + common[:1] + common
            rng.shuffle(text)
            rows.append((len(rows), " ".join(text), lang))
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in got if not r.kept} == {0, 12, 24, 36}


def test_shared_lines_stay_in_the_last_document(docs, texts, none):
    def key(line):
        return line.strip(" \t\n\v\f\r").translate(LOWER)

    holders = defaultdict(set)
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    last = {k: max(v) for k, v in holders.items() if len(v) >= 5}
    assert last
    got = {r.doc_id: r.text for r in drop_shared_lines(docs).collect()}
    for i, t in texts.items():
        want = None if t is None else "\n".join(x for x in t.split("\n") if last.get(key(x), i) == i)
        assert got[i] == want
    assert drop_shared_lines(none).columns == none.columns


def test_benchmark_passages(spark, docs, texts, none):
    items = [(1, " ".join(plain_words(texts[20])[:14])), (2, "one"), (3, None), (None, "x"), (4, "..."), (5, "ONE two, three")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    patterns = defaultdict(set)
    for item, text in items:
        w = plain_words(text) if item else []
        for k in range(max(1, len(w) - 9) if w else 0):
            patterns[tuple(w[k : k + 10])].add(str(item))
    for chars in (10**7, 60):
        got = {r.doc: r for r in benchmark_hits(docs, bench, block_chars=chars).collect()}
        for i, t in texts.items():
            w, hit, found = plain_words(t), set(), set()
            for p, who in patterns.items():
                for k in range(len(w) - len(p) + 1):
                    if tuple(w[k : k + len(p)]) == p:
                        hit.update(range(k, k + len(p)))
                        found |= who
            spans = [range(a, b) for a, b in zip(got[i].hit_from, got[i].hit_to, strict=True)]
            assert (set().union(*spans), got[i]["items"], got[i].n_words) == (hit, sorted(found), len(w))
    assert benchmark_hits(none, bench).isEmpty()
    assert benchmark_hits(docs, bench.limit(0)).where(F.size("items") > 0).isEmpty()


def test_repeated_passages(docs, texts, none):
    places = defaultdict(int)
    for t in texts.values():
        w = words(t)
        for k in range(len(w) - 34):
            places[tuple(w[k : k + 35])] += 1
    got = {r.doc_id: r for r in drop_repeated_passages(docs, count_cols=("all", "gone")).collect()}
    for i, t in texts.items():
        w, covered = words(t), set()
        for k in range(len(w) - 34):
            if places[tuple(w[k : k + 35])] > 1:
                covered.update(range(k, k + 35))
        assert (got[i]["all"], got[i].gone) == (len(w), len(covered))
        assert got[i].text == (None if t is None else " ".join(x for k, x in enumerate(w) if k not in covered))
    assert drop_repeated_passages(none).isEmpty()


def test_license_notices(spark):
    rows = [
        (0, "CC-BY, all rights  reserved. cc by cc by"),
        (1, "Some text. Licensd under the Apache Licence, Version 2.0"),
        (2, "licensed goods under the counter"),
        (3, None),
    ]
    found = find_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc: r.n_words for r in found} == {i: len(plain_words(t)) for i, t in rows}
    got = {r.doc: r.notices for r in found}
    assert [(n.label, n.first_word) for n in got[0] if n.exact] == [("cc-by", 0), ("cc-by", 5), ("cc-by", 7), ("reserved", 2)]
    (found,) = got[1]
    assert (found.label, found.exact, found.first_word, found.last_word) == ("apache", False, 2, 6) and found.errors > 0
    assert got[2] == got[3] == []


def test_license_labels_count_words(spark, tmp_path):
    docs = spark.createDataFrame([(1, "CC-BY, all rights reserved"), (2, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = license_labels(spark, str(tmp_path))
    assert dict(got.dtypes)["n_words"] == "bigint"
    assert {r.doc_id: r.n_words for r in got.collect()} == {1: 5, 2: 0}


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up personal data for this test.
    text = "4111111111111111 4111111111111112 29.02.1980 30.02.1980 +1 (017) 555-7713 10.1.2.3 300.1.2.3 an.a@b.example"
    rows = [(0, text, 1), (1, "card 4111-1111-1111-1111.", 1), (2, None, 1), (3, "", 1), (4, "no data", 1)]
    docs = spark.createDataFrame(rows, "id long, text string, n long")
    got = {r.id: r for r in pseudonymise(docs, "key", count_col="replaced").collect()}
    new, old = got[0].text.split(" "), text.split(" ")
    assert [new[i] == old[i] for i in (1, 3, 8)] == [True] * 3 and not {*new} & {old[k] for k in (0, 2, 6, 7, 9)}
    assert re.fullmatch(r"\d{16} \d{16} \d\d\.\d\d\.(19|20)\d\d \S+ \+1 \(\d{3}\) \d{3}-\d{4} [\d.]+ \S+ \w+@b\.example", got[0].text)
    digits = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(new[0]))]
    assert sum(x // 10 + x % 10 for x in digits) % 10 == 0
    assert re.sub(r"\D", "", got[1].text) == new[0]
    assert (got[2].text, got[3].text, got[4].text, got[0].replaced) == (None, "", "no data", 5)


def test_short_numbers_are_permuted(spark):
    dates = spark.sql("SELECT id, date_format(date_add(date'1990-01-01', int(id)), 'yyyy-MM-dd') AS text FROM range(3000)")
    assert pseudonymise(dates, "key").select("text").distinct().count() == 3000


@pytest.mark.parametrize("text, kept", [
    # Made-up personal data for this test; ``kept`` is what the form keeps.
    ("call +33 1 23 45 67 89 now", r"call \+33 \d \d\d \d\d \d\d \d\d now"),
    ("call 01 23 45 67 89.", r"call 0\d \d\d \d\d \d\d \d\d\."),
    ("(212) 555-0187", r"\(2\d\d\) \d{3}-\d{4}"),
    ("020 7946 0958", r"0\d\d \d{4} \d{4}"),
    ("0044 20 7946 0958", r"0044 \d\d \d{4} \d{4}"),
    ("NL91ABNA0417164300 and", r"NL\d\dABNA\d{10} and"),
    ("BE68 5390 0754 7034 2024", r"BE\d\d \d{4} \d{4} \d{4} 2024"),
    ("password: hunter22x", r"password: [0-9a-f]{9}"),
    ("token=abcdef12345, then", r"token=[0-9a-f]{11}, then"),
    ("API_KEY = 'abc123'", r"API_KEY = '[0-9a-f]{6}'"),
    ("password=ab!cdef", r"password=[0-9a-f]{7}"),
    ('{"secret": "xyzzy"}', r'{"secret": "[0-9a-f]{5}"}'),
])
def test_written_forms_of_personal_data(spark, text, kept):
    docs = spark.createDataFrame([(text,), (f"Again: {text}",)], "text string")
    plain, again = (r.text for r in pseudonymise(docs, "key").collect())
    assert plain != text and re.fullmatch(kept, plain)
    assert again == f"Again: {plain}"


def test_what_only_looks_like_personal_data_stays(spark):
    texts = [
        "DE00370400440532013000", "the secret: patience", "token economy", "version 01.02.03.04.05.06", "pages 212-555",
        "1 000 000 000", "0.123 456 789", "300 400 5000", "AB12 CDEF GHIJ KLMN", "2024-13-45", "password:", "+5 or +12 34",
    ]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r.text for r in pseudonymise(docs, "key").collect()] == texts


def test_pseudonyms_of_account_numbers_are_valid_and_the_key_is_hidden(spark):
    docs = spark.createDataFrame([("DE89 3704 0044 0532 0130 00",), ("GB82WEST12345698765432",), (None,), ("",), ("x 1" * 100_000,)], "text string")
    hidden = pseudonymise(docs, "a-made-up-key")
    got = [r.text for r in hidden.collect()]
    for text in got[:2]:
        compact = text.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1
    assert got[2:] == [None, "", "x 1" * 100_000]
    assert "a-made-up-key" not in hidden._jdf.queryExecution().toString()
    assert pseudonymise(docs.limit(0), "key", count_col="n").columns == ["text", "n"]


def test_license_names_count_exactly_and_many_notices_are_quick(spark):
    texts = [
        "released under the mpl license", "Relesed under the MIT license", "// SPDX-License-Identifier: Apache-2.0", "SPDX-License-Identifier:",
        "Licensed under the GNU Lesser General Public License", "", None, "all rights reserved, " * 80_000,
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc: r.notices for r in find_notices(rows).collect()}
    assert [[n.label for n in got[i] if not n.exact] for i in range(7)] == [[], ["mit"], ["apache"], [], ["lgpl"], [], []]
    assert [n.first_word for n in got[7]] == list(range(0, 240_000, 3))
    assert find_notices(rows.limit(0)).isEmpty()


@pytest.mark.parametrize("blocks, weights", [
    ([500, 300, 130], [5.0, 3.0, 1.3]),
    ([50_000] + [5_263] * 19, [5_000_000**0.5] + [526_300**0.5] * 19),
    ([3] * 2_500, [1 + i % 7 for i in range(2_500)]),
])
def test_prefixes_keep_to_the_weights(blocks, weights):
    places = block_positions(blocks, weights)
    assert sorted(places) == list(range(sum(blocks)))
    parts = np.split(places, np.cumsum(blocks)[:-1])
    until = min(p[-1] for p in parts) + 1
    for p, w in zip(parts, weights, strict=True):
        assert (np.diff(p) > 0).all()
        length = np.arange(until + 1)
        assert (abs(np.searchsorted(p, length) - length * w / sum(weights)) < 1).all()


def test_mix_keeps_every_row(spark, docs, none):
    weights = {"a": 5.0, "b": 3.0, None: 1.3}
    mixed = interleave_sources(docs, weights, block_docs=3)
    assert mixed.count() == docs.count() == mixed.select("mix_order").distinct().count()
    many = spark.range(2_100).selectExpr("id AS doc_id", "string(id) AS source")
    assert interleave_sources(many).select("mix_order").distinct().count() == 2_100
    assert interleave_sources(none).isEmpty()
    with pytest.raises(ValueError):
        interleave_sources(docs, {"a": 1.0})


def test_archives_read_back(spark):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u", None), (4, "u", ""), (5, "u", "x" * 90_000)]
    pages += [(i, "u", f"<p>page {i} of many with the same words</p>" * (i % 7)) for i in range(6, 400)]
    archives = archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string"))
    got = {r.record_id: r for r in read_archives(archives).collect()}
    assert len(got) == len(pages) and not any(r.error for r in got.values())
    assert got["urn:page:1"].record_type == "revisit" and got["urn:page:1"].refers_to == "urn:page:2"
    assert bytes(got["urn:page:2"].payload).decode() == "<p>é</p>" and got["urn:page:1"].payload_bytes == 9
    cut = read_archives(archives.selectExpr("name", "substr(content, 1, length(content) - 5) AS content"))
    assert cut.where("error IS NOT NULL").count() == archives.count()


def test_loss_difference_tells_held_out_texts_apart(spark):
    rng = random.Random(1)
    topic = {"good": [f"g{i}" for i in range(60)], "bad": [f"b{i}" for i in range(60)]}
    rows = []
    for i in range(300):
        kind = "good" if i % 2 else "bad"
        rows.append((i, " ".join(rng.choice(topic[kind] + ["the", "of"]) for _ in range(40)), kind, i < 200))
    docs = spark.createDataFrame([*rows, (300, None, "good", True), (301, " ", "bad", False)], "doc_id long, text string, kind string, seen boolean")
    got = {r.doc: r.loss_difference for r in loss_differences(docs, "seen AND kind = 'good'").collect()}
    assert got[300] is got[301] is None
    held_out = [(got[i], kind) for i, _, kind, seen in rows if not seen]
    assert max(x for x, k in held_out if k == "good") < min(x for x, k in held_out if k == "bad")


def test_common_ngrams_are_not_gathered_in_one_task(docs, monkeypatch):
    gathered = {r.doc: r.loss_difference for r in loss_differences(docs, "doc_id % 3 = 0").collect()}
    monkeypatch.setattr(cross_entropy, "COMMON_DOCS", 12)
    monkeypatch.setattr(cross_entropy, "DOC_SAMPLE", 1)
    sizes = []
    find = cross_entropy._common_grams
    monkeypatch.setattr(cross_entropy, "_common_grams", lambda *a: sizes.append(len(found := find(*a))) or found)
    apart = {r.doc: r.loss_difference for r in loss_differences(docs, "doc_id % 3 = 0").collect()}
    assert sizes[0] >= 20 and apart == pytest.approx(gathered, abs=1e-5)


def test_ngrams_are_packed_once_for_each_document():
    batch = pa.record_batch({"doc": [1, 2], "target": [0, 1], "text": ["the " * 1000, "the end"]})
    (texts,) = cross_entropy._sources(iter([batch]), 10)
    assert len(texts[2]) == 3 + 4 and sorted(texts[4]) == [1] * 5 + [999, 1000]


@pytest.mark.parametrize("source_pairs, part_pairs", [(1_500_000, 1_500_000), (300, 500)])
def test_loss_differences_follow_their_definition(spark, docs, texts, none, monkeypatch, source_pairs, part_pairs):
    monkeypatch.setattr(cross_entropy, "SOURCE_PAIRS", source_pairs)
    monkeypatch.setattr(cross_entropy, "PART_PAIRS", part_pairs)
    rows = [(i, words((t or "").translate(LOWER)), i % 3 == 0) for i, t in [*texts.items(), (20, texts[20])]]
    pairs = lambda w: [*w, *zip(w, [*w[1:], None])]
    everywhere = Counter(g for _, w, _ in rows for g in pairs(w))
    wanted = Counter(g for _, w, good in rows if good for g in pairs(w))
    size, total, good_total = (len({x for _, w, _ in rows for x in w}), *(sum(len(w) for _, w, g in rows if g or k) for k in (1, 0)))
    want = []
    for i, w, good in rows:
        own, gain = Counter(pairs(w)), 0.0
        left = lambda g: (wanted[g] - own[g] * good, (everywhere[g] - own[g]) * good_total / total)
        ratio = lambda a, b, smooth: math.log((a + smooth) / (b + smooth))
        rest = ratio(good_total - len(w) * good, (total - len(w)) * good_total / total, 0.1 * size)
        for a, b in zip(w, [*w[1:], None]):
            gain += 0.5 * (ratio(*left((a, b)), 0.1) - ratio(*left(a), 0.1 * size)) + 0.5 * (ratio(*left(a), 0.1) - rest)
        want.append((i, len(w), -gain / len(w) if w else None))
    got = loss_differences(docs.union(docs.where("doc_id = 20")), "doc_id % 3 = 0").collect()
    by_id = lambda rows: sorted(rows, key=lambda r: r[:2])
    for a, b in zip(by_id(map(tuple, got)), by_id(want), strict=True):
        assert a[:2] == b[:2] and a[2] == (None if b[2] is None else pytest.approx(b[2], abs=1e-5))
    assert loss_differences(none, "true").isEmpty()
    assert loss_differences(docs, "false").where("loss_difference IS NOT NULL").isEmpty()


def test_links_stay_in_proportion_to_a_large_group_of_near_copies(spark):
    """Every member of a group met every other one in each of many meetings."""
    meetings = [(a, min(m, a), m) for m in range(40) for a in range(m, 2000)]
    links = spark.createDataFrame(meetings, "a long, b long, m long").select("a", "b").repartition(5)
    needed = fewer_links(links)
    assert needed.count() <= 3 * 2000
    found = connected_components(links.union(spark.createDataFrame([(9001, 9000)], "a long, b long"))).collect()
    assert {(r.node, r.component) for r in found} == {(i, 0) for i in range(2000)} | {(9000, 9000), (9001, 9000)}
    assert connected_components(links.limit(0)).count() == 0


def test_rows_that_share_an_id_are_judged_by_their_own_text(spark):
    rng = random.Random(1)
    good = " ".join(f"{rng.choice(COMMON_WORDS['en'])} w{rng.randrange(900)}" for _ in range(40))
    rows = [(1, good, "en"), (1, "too short", "en"), (None, "short", "en")] + [(i, good + f" {i}", "en") for i in range(2, 30)]
    docs = spark.createDataFrame([(*r, "clash", 1, 2) for r in rows], "doc_id long, text string, lang string, source string, doc long, row long")
    kept = drop_low_quality(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted((r[0] or 0, r[1]) for r in rows if r[1] != "too short")


def test_whole_pipeline_with_clashing_columns_and_repeated_rows(spark, scratch):
    """Texts are made up: plain ones, a near copy, a benchmark passage and one that is too short."""
    rng = random.Random(6)
    plain = lambda: [f"{rng.choice(COMMON_WORDS['en'])} w{rng.randrange(5000)}" for _ in range(60)]
    texts = [plain() for _ in range(60)]
    item = " ".join(f"q{i}" for i in range(12))
    texts[10] = [*texts[9][:-1], "changed here"]
    texts[20] = [*texts[20], item]
    rows = [(i, " ".join(t), "en", "ab"[i % 2], i, "x") for i, t in enumerate(texts)] + [(70, "short", "en", "a", 0, "x")]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, doc long, key string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    mixed = corpus_pipeline.run(spark, scratch)
    assert set(docs.columns) <= set(mixed.columns)
    assert sorted(r.doc_id for r in mixed.collect()) == [i for i in range(60) if i not in (10, 20)]
