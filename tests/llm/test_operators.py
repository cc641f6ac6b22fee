"""Each corpus operator against a brute-force version, on small made-up corpora with odd rows."""

from __future__ import annotations

import math
import os
import time
import zlib
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from storelens.llm import (
    exact_dedup, html_extraction, license_scan, packing, quality_rules, sharding, simhash_dedup, source_mixing,
    substring_dedup, url_filter,
)
from storelens.llm.common import written_tables
from tests.compare import assert_same

# Columns named like those the operators make themselves.
SCHEMA = "doc_id bigint, text string, source string, key string, kept string, `odd.name` string"


def words(seed: int, count: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(count))


def corpus_rows() -> list[tuple]:
    passage = words(99, 70)
    texts = [
        (1, words(1, 120)), (2, words(1, 120)), (3, words(1, 120).replace(" ", "\n ")), (4, None), (5, ""), (6, " \t\n"),
        (7, words(7, 80) + " " + passage), (8, passage + " " + words(8, 60)), (9, words(9, 3)), (10, words(10, 9000)),
        (11, "same words " * 90), (None, words(12, 60)), (13, words(13, 70)), (13, words(13, 70)), (13, words(14, 70)),
        (15, words(15, 100) + " x"), (16, words(15, 100) + " y"), (17, "É é İ ß. " + words(17, 55)),
    ]
    return [(i, t, f"s{n % 3}" if n % 5 else None, "k", "no", "o") for n, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus_rows(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def location(docs, tmp_path_factory):
    """The made-up corpus with labels and pages, as Parquet."""
    spark, folder = docs.sparkSession, str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 1, 0), (7, 1, 0), (11, 0, 0), (None, 0, None)], "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_index_inserts_finds_deletes_and_grows():
    index = exact_dedup.CuckooIndex(buckets=2)
    digests = [xxhash.xxh3_128_digest(str(i)) * 2 for i in range(3000)]
    for i, digest in enumerate(digests):
        index.insert(digest, i)
    assert [index.values[index.find(d)] for d in digests] == list(range(3000))
    assert all(index.delete(d) for d in digests[::2]) and not index.delete(digests[0])
    assert [index.find(d) >= 0 for d in digests] == [i % 2 == 1 for i in range(3000)]
    assert len(list(index)) == 1500


def test_exact_duplicates_match_reference_sql(location, spark):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{location}/documents.parquet/*.parquet'")
    assert_same(exact_dedup.run_exact_duplicates(spark, location), con, exact_dedup.EXACT_DUPLICATES_SQL)


def test_exact_copies_are_dropped_and_can_be_withdrawn(docs, empty):
    left = exact_dedup.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter([3, 6, 7, 8, 9, 10, 11, None, 13, 13, 15, 16, 17])
    assert exact_dedup.drop_exact_duplicates(empty).count() == exact_dedup.exact_duplicates(empty).count() == 0
    spark = docs.sparkSession
    rows = spark.createDataFrame([(b"a" * 32, 5, 1, 1), (b"b" * 32, 6, 1, 1)], "digest binary, doc_id bigint, n_chars bigint, copies bigint")
    index = exact_dedup.digest_index(rows)
    later = exact_dedup.digest_index(rows.where("doc_id = 6"), base=index, withdrawn=index.where("keep_id = 5"))
    assert [(r.keep_id, r.copies) for r in later.collect()] == [(6, 2)]


def test_text_statistics_match_plain_counting():
    text = "a b c a b c #x\n\n same line\nsame line\n same line É"
    w = text.split()
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    got = dict(zip(quality_rules.STATISTICS, quality_rules.text_statistics(text.encode())))
    assert (got["n_words"], got["word_chars"], got["n_symbols"]) == (len(w), sum(map(len, w)), 1)
    assert (got["n_dup_lines"], got["n_repeat_words"]) == (0, len(repeated))
    assert quality_rules.text_statistics(None) == (0,) * len(quality_rules.STATISTICS)


def test_quality_model_separates_held_out_documents(spark):
    # Made up: plain texts are good, texts full of symbols are bad.
    rows = [(i, words(i, 90 + i % 40).replace(" ", "$$$ " if i % 4 == 0 else " ")) for i in range(240)]
    stats = quality_rules.measure(spark.createDataFrame(rows, "doc_id bigint, text string"))
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 120)], "doc_id bigint, quality int")
    model = quality_rules.fit_quality_model(stats, labels)
    held_out = [r for r in quality_rules.judged(stats, model).collect() if r.doc_id >= 120]
    assert np.mean([r.kept == (r.doc_id % 4 != 0) for r in held_out]) > 0.95


def test_near_duplicates_match_comparing_all_pairs(docs, empty, monkeypatch):
    rows = simhash_dedup.near_duplicates(docs).collect()
    prints = [r.fingerprint & (1 << 64) - 1 for r in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    ids = defaultdict(list)
    for r, g in zip(rows, group):
        ids[g].append(r.key.doc_id)
    first = lambda found: min((i for i in found if i is not None), default=None)
    assert [r.keep_key.doc_id for r in rows] == [first(ids[g]) for g in group]
    assert simhash_dedup.drop_near_duplicates(docs).count() == len(ids)
    assert simhash_dedup.near_duplicates(empty).count() == 0


def test_large_files_of_fingerprints_are_searched_in_blocks(spark):
    rng = np.random.default_rng(3)
    near = {int(1 << rng.integers(0, 60) | 1 << rng.integers(0, 60)) for _ in range(60)}
    points = spark.createDataFrame([(p,) for p in near | {0x7FFF << 40}], "fingerprint bigint")
    for block_rows in (5, 10_000):
        found = simhash_dedup.components(simhash_dedup.linked_fingerprints(points, block_rows=block_rows)).collect()
        assert {r.node for r in found} == near and len({r.root for r in found}) == 1


def test_fingerprint_counts_bits_of_shingle_hashes():
    text = "A b C d e f"
    hashes = [xxhash.xxh64_intdigest(" ".join(s), 42) for s in zip(*("a b c d e f".split()[k:] for k in range(4)))]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(text.encode()) == want and simhash_dedup.fingerprint(None) == 0


def test_mixture_uses_every_document_within_the_limit(docs, empty):
    rows = source_mixing.mixture(docs, repetition_limit=3.0, block_tokens=2000).collect()
    assert Counter(r.key.row.doc_id for r in rows).keys() == {r[0] for r in corpus_rows()}
    assert max(r.epoch for r in rows) < 3
    blocks = defaultdict(list)
    for r in rows:
        blocks[r.block].append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) for slots in blocks.values())
    mixed = source_mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() >= docs.count()
    assert source_mixing.mix_documents(empty).count() == 0


def test_each_use_of_a_source_has_its_own_order_and_a_shared_text_keeps_its_sources(spark):
    rows = [(i, f"text {i}", "small") for i in range(20)] + [(i, f"long text {i} of the large source", "large") for i in range(200)]
    docs = spark.createDataFrame([*rows, (1, "text 1", "large")], "doc_id int, text string, source string")
    uses = defaultdict(list)
    for r in source_mixing.mixture(docs, repetition_limit=2.0).orderBy("epoch", "block", "slot").collect():
        uses[r.source, r.epoch].append(r.key.row.doc_id)
    assert sorted(uses["small", 0]) == list(range(20)) and len(uses["large", 0]) == 201
    assert uses["small", 1] != uses["small", 0][: len(uses["small", 1])]
    mixed = source_mixing.mix_documents(docs).where("text = 'text 1'").collect()
    assert {r.source for r in mixed} == {"small", "large"}


def test_packed_sequences_hold_their_documents_tokens(docs, empty):
    sequences = packing.packed_sequences(docs, capacity=512).collect()
    pieces = Counter()
    for s in sequences:
        cuts = np.cumsum([0, *s.lengths]) * 4
        assert cuts[-1] == len(s.ids) <= 2048
        pieces.update((doc_id, bytes(s.ids[a:b])) for doc_id, a, b in zip(s.doc_ids, cuts, cuts[1:]))
    assert pieces == Counter((r.doc_id, bytes(r.ids)) for r in packing.token_pieces(docs, capacity=512).collect())
    assert [s.sequence_id for s in sequences] != sorted(s.sequence_id for s in sequences)
    assert packing.packed_sequences(empty).count() == 0


def test_packed_tokens_are_moved_compressed(spark, docs):
    with written_tables() as written:
        packing.packed_sequences(docs)
    (moved,) = written
    rows = spark.read.parquet(moved).collect()
    assert sum(len(r.ids) for r in rows) < 2 * sum(r.length for r in rows)


@pytest.mark.parametrize("ids", [[1], [2**16 - 1, 0], [5, 2**16, 2**32 - 1]])
def test_compressed_tokens_come_back(ids):
    plain = np.array(ids, "<u4").tobytes()
    assert packing.expanded(packing.compact(plain), len(ids)) == plain


def test_mixing_exponent_meets_its_target(spark):
    shares = np.array([0.7, 0.2, 0.1])
    table = spark.createDataFrame([(float(s),) for s in shares], "share double")
    exponent = source_mixing.mixing_exponent(table, repetition_limit=2.0)
    assert 7 ** (1 - exponent) == pytest.approx(2.0, abs=1e-4)
    weights = shares ** source_mixing.mixing_exponent(table, entropy=1.0)
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() == pytest.approx(1.0, abs=1e-4)


def test_new_shard_takes_rows_only_into_itself(docs, empty, spark, tmp_path):
    keys = spark.range(4000).withColumnRenamed("id", "doc_id")
    both = sharding.sharded(sharding.sharded(keys, "doc_id", [1, 1, 2]), "doc_id", [1, 1, 2, 1], "grown").collect()
    assert all(r.grown in (r.shard, 3) for r in both)
    sizes = Counter(r.shard for r in both)
    assert sizes[2] == pytest.approx(2000, rel=0.1) and sizes[0] == pytest.approx(1000, rel=0.1)
    saved = sharding.save_shards(docs, "doc_id", [1, 1], str(tmp_path / "shards"))
    assert spark.read.parquet(saved).count() == docs.count()
    assert sharding.sharded(empty, "doc_id", [1]).count() == 0


def test_packing_keeps_every_token_and_wastes_little(docs, empty):
    rows = packing.packed_documents(docs).collect()
    tokenizer, want = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)), Counter()
    for doc_id, text, *_ in corpus_rows():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            want[doc_id, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = np.cumsum([0, *(length for _, length in sorted(parts))])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 4096
    assert len(sequences) == -(-sum(r.length for r in rows) // 4096)
    assert packing.packed_documents(empty).count() == 0


def test_filling_is_as_full_as_any_subset():
    rng = np.random.default_rng(5)
    for _ in range(30):
        lengths = rng.integers(3, 40, 9)
        sums = {0}
        for length in lengths.tolist():
            sums |= {s + length for s in sums if s + length <= 60}
        filling = packing.best_filling(np.bincount(lengths, minlength=61), 60)
        assert sum(filling) == max(sums) and not Counter(filling) - Counter(lengths.tolist())


def fewest_sequences(lengths: list[int], capacity: int) -> int:
    """By going through all subsets: the sequences used and the fill of the last one, as few as can be."""
    best = {0: (1, 0)}
    for chosen in range(1, 1 << len(lengths)):
        ways = []
        for i, length in enumerate(lengths):
            if chosen >> i & 1:
                used, fill = best[chosen ^ 1 << i]
                ways.append((used, fill + length) if fill + length <= capacity else (used + 1, length))
        best[chosen] = min(ways)
    return best[(1 << len(lengths)) - 1][0]


def test_plans_use_as_few_sequences_as_an_exact_search():
    rng = np.random.default_rng(8)
    cases = [(100, [61, 53, 47, 46, 44, 37, 26, 24, 22, 22, 12])]
    cases += [(capacity := int(rng.integers(10, 60)), rng.integers(1, capacity + 1, rng.integers(1, 11)).tolist()) for _ in range(300)]
    for capacity, lengths in cases:
        plan = packing.packing_plan(Counter(lengths), capacity, math.inf)
        place = defaultdict(list)
        for length, (first, sequence, uses, offset), end in (
            (int(row[0]), row[1:].tolist(), int(plan[i + 1, 1]) if i + 1 < len(plan) and plan[i + 1, 0] == row[0] else lengths.count(int(row[0])))
            for i, row in enumerate(plan)
        ):
            for rank in range(end - first):
                place[sequence + rank // uses].append((offset + rank % uses * length, length))
        assert Counter(length for parts in place.values() for _, length in parts) == Counter(lengths)
        for parts in place.values():
            ends = np.cumsum([0, *(length for _, length in sorted(parts))])
            assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
        assert len(place) == fewest_sequences(lengths, capacity), (capacity, lengths)
    assert len(packing.packing_plan(Counter(), 10)) == 0


def test_repeated_passages_are_removed_from_later_documents(docs, empty):
    split = [(i, (t or "").encode().split()) for i, t, *_ in corpus_rows()]
    first: dict[tuple, int] = {}
    for i, w in split:
        for k in range(len(w) - 49 if i is not None else 0):
            first[tuple(w[k : k + 50])] = min(i, first.get(tuple(w[k : k + 50]), i))
    want = Counter()
    for i, w in split:
        gone = {k + j for k in range(len(w) - 49 if i is not None else 0) if first[tuple(w[k : k + 50])] < i for j in range(50)}
        want[i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()] += 1
    assert Counter(map(tuple, substring_dedup.without_repeats(docs).collect())) == want
    assert substring_dedup.without_repeats(empty).count() == 0


def test_notices_are_found_once_in_changed_surroundings(spark, docs):
    mit = license_scan.NOTICES["MIT"]
    rows = [(1, f"the mit {words(1, 50)} -- {mit.upper()}! {words(2, 9)}"), (2, f"{mit} {mit} {mit}"), (3, "under the license"), (4, None)]
    found = {r.doc_id: [n.license for n in r.notices] for r in license_scan.license_notices(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: ["MIT"], 2: ["MIT"], 3: [], 4: []}
    assert license_scan.license_notices(docs).count() == docs.count()


def test_notice_is_covered_alike_wherever_it_stands():
    template = license_scan.plain_words(license_scan.NOTICES["Apache-2.0"].encode())
    notice = license_scan.plain_words(b"Licensed under the terms of the well known Apache License, Version 2.0")
    for before in range(20):
        text = [b"licensed", b"under", b"other", b"terms"][: before % 5] + [b"word"] * before + notice + [b"the", b"version"]
        start = text.index(b"of") - 4
        assert (1.0, start, start + len(notice)) in license_scan.find_notices(text, template)


def test_similar_licenses_are_both_found(spark):
    text = "Licensed under CC BY-NC 4.0 are the pictures. All the words are different: Licensed under CC BY 4.0"
    row = license_scan.license_notices(spark.createDataFrame([(1, text), (2, text[:27])], "doc_id int, text string")).orderBy("doc_id").collect()
    assert [[(n.license, n.first_word) for n in r.notices] for r in row] == [[("CC-BY-NC-4.0", 0), ("CC-BY-4.0", 15)], [("CC-BY-NC-4.0", 0)]]


def test_full_texts_and_file_headers_are_found(spark):
    header = lambda name, version: license_scan.GNU_HEADER.format(name=name, version=version).replace("\n", "\n# ")
    templates = license_scan.license_templates()
    longest = {name: max((text for other, text in templates if other == name), key=len) for name, _ in templates}
    texts = [(name, f"Copyright 2020 Someone.\n{text}\n{words(1, 40)}") for name, text in longest.items()]
    texts += [("GPL-3.0", header("GNU General Public License", 3)), ("GPL-2.0", header("GNU General Public License", 2)), ("Apache-2.0", license_scan.APACHE_HEADER)]
    texts += [("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"), ("MIT", longest["MIT"].replace("THE SOFTWARE IS", "THIS CODE IS"))]
    found = license_scan.license_notices(spark.createDataFrame([(i, text) for i, (_, text) in enumerate(texts)], "doc_id int, text string")).collect()
    assert {r.doc_id: [n.license for n in r.notices] for r in found} == {i: [name] for i, (name, _) in enumerate(texts)}


# A made-up page with all parts that don't belong to the article.
PAGE = """<body><div class="site-header"><a href=/>Home</a></div><ul class="menu"><li><a>One</a><li><a>Two</a></ul>
<div id=cookie-notice>We use cookies to give you the best experience.</div><div class="content"><h2>A title</h2>
<p>First paragraph with a good number of words, which goes on &amp; on.<p>Short   one.</p><div class="ad">Buy now for less.</div>
<script>var t = "</p>";</script><p>Second long paragraph, with <a href=x>a link</a><br>and more words than needed.</p></div>
<section class="comments"><p>I like this very much, it is a fine article.</p></section><form><label>Your name</label></form></body>"""


def test_main_text_leaves_boilerplate_out(spark):
    want = "A title\nFirst paragraph with a good number of words, which goes on & on.\nShort one.\n" \
        "Second long paragraph, with a link and more words than needed."
    weights = html_extraction.fit_weights([])
    assert html_extraction.main_text(PAGE, weights) == want
    assert [html_extraction.main_text(t, weights) for t in (None, "", "<p", "</div></p>")] == [""] * 4
    pages = spark.createDataFrame([(1, None, PAGE), (1, None, PAGE), (None, "u", None)], "page_id int, url string, html string")
    rows = html_extraction.extracted_texts(pages, html_extraction.fit_on_pages(pages)).collect()
    assert Counter(r.text for r in rows) == {want: 2, "": 1}


def test_class_names_of_wrappers_do_not_hide_the_article():
    weights = html_extraction.fit_weights([])
    article = '<article><div class="entry-header"><h1>A title</h1></div><p>Short one.</p><div class="ad">Buy now for less.</div></article>'
    comment = '<div id="comments"><article class="comment-body"><p>I like this very much.</p></article></div>'
    for wrapper in ('<div class="content-sidebar-wrap"><main>{}</main></div>', '<div class="layout has-sidebar">{}</div>', '<main class="has-sidebar">{}</main>'):
        assert html_extraction.main_text(wrapper.format(article + comment), weights) == "A title\nShort one."
    long = " ".join(["word"] * 80) + "."
    assert html_extraction.main_text(f'<div class="has-sidebar"><p>{long}</p><p>{long}</p></div>', weights) == f"{long}\n{long}"
    assert html_extraction.main_text(f"<nav><article>{long}</article></nav>", weights) == ""


def test_phrases_and_formulas_stay_inside_their_paragraph():
    weights = html_extraction.fit_weights([])
    page = "<p>The value <math><mi>x</mi></math> is large. <svg><title>icon</title></svg>Next <label>word</label> here, <noscript><p>not</p></noscript>as well.</p>"
    assert html_extraction.main_text(page, weights) == "The value x is large. Next word here, as well."
    table = "<main><table><tr><td>A first cell.<td>A second cell.<tr><td><ul><li>One item.<li>Another item.</ul></table></main>"
    assert html_extraction.main_text(table, weights) == "A first cell.\nA second cell.\nOne item.\nAnother item."


def test_long_notices_and_comments_go_without_fitted_weights():
    weights = html_extraction.fit_weights([])
    long = " ".join(["word"] * 300) + "."
    for extra in (f'<div id="cookie-notice"><p>{long}</p></div>', f'<section class="comments"><article><p>{long}</p></article></section>'):
        assert html_extraction.main_text(f"<article><p>{long}</p><p>Short one.</p></article>{extra}", weights) == f"{long}\nShort one."
    assert html_extraction.main_text(f'<form class="with-comments"><p>{long}</p></form>', weights) == long


def test_neighbours_outvote_a_block_of_links_and_a_tag(monkeypatch):
    weights = html_extraction.fit_weights([])
    text = " ".join(["word"] * 30) + "."
    links = "".join(f"<li><a href=/{i}>Another page</a></li>" for i in range(6))
    page = f"<main><p>{text}</p><p><a href=/r>The whole report</a></p><p>{text}</p><ul>{links}</ul></main>"
    assert html_extraction.main_text(page, weights) == f"{text}\nThe whole report\n{text}"
    monkeypatch.setattr(html_extraction, "ADJACENT_COST", 0.0)
    monkeypatch.setattr(html_extraction, "SAME_PARENT_COST", 0.0)
    assert html_extraction.main_text(page, weights) == f"{text}\n{text}"


def test_time_grows_with_the_length_of_a_page():
    weights = html_extraction.fit_weights([])
    start = time.monotonic()
    for unclosed in ("<div>", "<b>", "<div></i>", "<p><span>"):
        assert html_extraction.main_text(unclosed * 100_000 + "A sentence of a few words.", weights) == "A sentence of a few words."
    paragraphs = "<p>A sentence of a few words.</p>" * 50_000
    assert html_extraction.main_text(paragraphs, weights).count("\n") == 49_999
    assert time.monotonic() - start < 60


def test_an_empty_table_of_pages_gives_no_texts(spark):
    pages = spark.createDataFrame([], "page_id int, url string, html string")
    assert html_extraction.extracted_texts(pages, html_extraction.fit_on_pages(pages)).count() == 0


def test_minimum_cut_costs_no_more_than_any_labelling():
    rng = np.random.default_rng(1)
    for _ in range(40):
        gains = rng.normal(size=7)
        edges = [(i, j, float(rng.random())) for i in range(7) for j in range(i) if rng.random() < 0.4]
        cost = lambda keep: sum(-g if k else g for g, k in zip(gains, keep)) / 2 + sum(c for a, b, c in edges if keep[a] != keep[b])
        best = min(cost([n >> i & 1 for i in range(7)]) for n in range(128))
        assert cost(html_extraction.minimum_cut(gains, edges).tolist()) == pytest.approx(best)


def test_longest_rule_wins_and_bad_hosts_are_blocked(spark):
    urls = [None, "no scheme", "http://A.example.com/en/1?x", "http://www.example.com/en/1", "http://x.net/es/", "http://x.net/de/", "http://bad.org/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    outcomes = spark.createDataFrame([("", None), ("a.example.com", None), ("www.example.com", False), ("x.net", False)] + [("bad.org", True)] * 50 + [("x.net", False)] * 50, "host string, bad boolean")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judged_urls(pages, outcomes).collect()}
    assert got == {
        0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("a.example.com", "/en/1", "example.com/en/", "block"),
        3: ("www.example.com", "/en/1", "www.example.com/en/", "allow"), 4: ("x.net", "/es/", "net/es/", "block"),
        5: ("x.net", "/de/", None, "allow"), 6: ("bad.org", "/1", None, "block"),
    }
    assert url_filter.judged_urls(pages.limit(0), outcomes.limit(0)).count() == 0


def test_sites_under_long_suffixes_have_their_own_reputation(spark):
    domains = {
        "x.bad.co.uk": "bad.co.uk", "co.uk": "co.uk", "a.b.me.github.io": "me.github.io", "www.example.com": "example.com", "com": "com", "": "",
        "a.b.c.ck": "b.c.ck", "c.ck": "c.ck", "a.www.ck": "www.ck", "localhost": "localhost",
    }
    hosts = spark.createDataFrame([(host,) for host in domains], "host string")
    assert {r.host: r.domain for r in url_filter.with_domains(hosts).collect()} == domains
    seen = [(f"h{i}.bad.co.uk", True) for i in range(20)] * 20 + [(f"h{i}.good{i}.co.uk", False) for i in range(40)] * 20
    outcomes = spark.createDataFrame([*seen, ("x.bad.co.uk", None), ("x.new.co.uk", None)], "host string, bad boolean")
    pages = spark.createDataFrame([(1, "http://x.bad.co.uk/"), (2, "http://x.new.co.uk/")], "page_id int, url string")
    assert {r.page_id: r.verdict for r in url_filter.judged_urls(pages, outcomes).collect()} == {1: "block", 2: "allow"}


def test_pipeline_runs_on_odd_and_empty_corpora(spark, location, docs, empty):
    assert corpus_pipeline.run(spark, location).count() > 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, location).columns == docs.columns
        assert stage(spark, empty, location).count() == 0
