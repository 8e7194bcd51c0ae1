"""The training-data operators against brute force, round trips and held-out rows.

All texts, vectors, pages and personal data here are made up for the tests.
"""

from __future__ import annotations

import itertools
import os
import random
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from seriesmill.llm import (
    bitslices, exact_dedup, language_mixture, main_text, mixing, packing, pii, quality, sharding, simhash_dedup,
    subset_packing, surrogates, tokens, vector_search,
)
from seriesmill.sources.snapshots import SnapshotStore

ODD_TEXTS = [None, "", " ", "a", "a", "b a", "\n\t", "é 漢字 x", "a b c d e f g", "A B c d e f g", "x" * 70_000]
DOCS = [(i, text, [None, "s", "S", ""][i % 4], "clash") for i, text in enumerate(ODD_TEXTS)] + [(3, "a", "s", "clash")] * 2


@pytest.fixture(scope="module")
def docs(spark):
    """Odd documents, with a repeated row and an extra column named like one the operators add."""
    return spark.createDataFrame(DOCS, "doc_id long, text string, source string, size string")


@pytest.fixture(scope="module")
def folder(spark, docs, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("odd"))
    docs.write.parquet(f"{root}/documents.parquet")
    docs.limit(0).write.parquet(f"{root}/none/documents.parquet")
    return root


def components(values, linked):
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(values)):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(values))]


def test_shards_are_even_and_gapless(spark, folder):
    rows = sharding.shard_documents(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(d[0] for d in DOCS)
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert all(r.text_crc32 == zlib.crc32((t or "").encode()) for r in rows
               for t in [dict((d[0], d[1]) for d in DOCS)[r.doc_id]])
    by_text = {}
    for r in rows:  # equal texts share a shard
        assert by_text.setdefault(r.text_crc32, r.shard) == r.shard
    assert sharding.shard_documents(spark, f"{folder}/none").count() == 0


def test_a_new_shard_takes_slots_only_into_itself(spark):
    records = spark.range(20_000).select(sharding.virtual_slot(F.col("id")).alias("virtual_slot"), F.lit(9).alias("size"))
    old = sharding.build_slot_map(sharding.slot_loads(records), 6)
    new, held = {r.virtual_slot: r.shard for r in sharding.add_shard(old, 6).collect()}, [0] * 7
    for r in old.collect():
        assert new[r.virtual_slot] in (r.shard, 6)
        held[new[r.virtual_slot]] += r.slot_bytes
    assert max(held) < 1.02 * min(held)


def test_a_stored_map_grows_from_its_latest_version(spark, tmp_path):
    records = spark.range(2_000).select(sharding.virtual_slot(F.col("id")).alias("virtual_slot"), F.lit(9).alias("size"))
    store = SnapshotStore(spark, str(tmp_path))
    sharding.save_slot_map(store, sharding.build_slot_map(sharding.slot_loads(records), 3))
    for shards in (3, 4):
        sharding.save_with_new_shard(store, shards)
    versions = [store.read(sharding.MAP_TABLE, snapshot_id=f"{v:06d}").agg(
        F.max("map_version"), F.countDistinct("shard")).first() for v in (1, 2, 3)]
    assert [tuple(v) for v in versions] == [(1, 3), (2, 4), (3, 5)]


@pytest.mark.parametrize("block_hash", [F.xxhash64, lambda block: F.length(block).cast("long")])
def test_equal_names_mean_equal_texts_even_where_hashes_collide(spark, block_hash):
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randrange(12))) for _ in range(120)] + [None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    groups = exact_dedup.duplicate_groups(rows, 3, block_hash).collect()
    same = {t or "": [i for i, other in enumerate(texts) if (other or "") == (t or "")] for t in texts}
    for r in groups:
        own = same[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))


def test_one_row_of_each_text_stays(docs):
    kept = exact_dedup.drop_duplicates(docs).collect()
    assert sorted(r.text or "" for r in kept) == sorted({t or "" for t in ODD_TEXTS})
    assert exact_dedup.drop_duplicates(docs.limit(0)).count() == 0


def test_bit_planes_find_the_components_of_all_pairs():
    draw = np.random.default_rng(0)
    for _ in range(20):
        count, radius = int(draw.integers(0, 200)), int(draw.integers(0, 7))
        values = draw.integers(0, 1 << 63, 9, np.uint64)[draw.integers(0, 9, count)]
        for _ in range(radius + 1):
            values = values ^ np.uint64(1) << draw.integers(0, 64, count).astype(np.uint64)
        groups = np.sort(draw.integers(0, 4, count))
        near = components(values, lambda i, j: groups[i] == groups[j]
                          and int(values[i] ^ values[j]).bit_count() <= radius)
        assert bitslices.connect_near(values, groups, radius).tolist() == near


def test_near_links_connect_what_all_pairs_connect(spark):
    draw = random.Random(3)
    values = [draw.getrandbits(64) for _ in range(40)]
    for _ in range(260):
        values.append(values[draw.randrange(len(values))] ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(1, 6))}))
    values = sorted({v - (v >> 63 << 64) for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {r.node: r.component for r in simhash_dedup.connected_components(
        simhash_dedup.near_links(prints, 3, bucket_rows=4)).collect()}
    near = components(values, lambda i, j: ((values[i] ^ values[j]) & (1 << 64) - 1).bit_count() <= 3)
    assert [found.get(v, v) for v in values] == [values[i] for i in near]


def test_fingerprint_is_the_majority_of_shingle_hashes(spark, folder):
    words = "the Quick brown fox\tjumps over É the quick BROWN fox".split()
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(len(words) - 2)]
    bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint("the Quick brown fox\tjumps over É the quick BROWN fox") == bits
    rows = {r.doc_id: r for r in simhash_dedup.find_near_duplicates(spark, folder).collect()}
    assert rows[0].fingerprint == "0" * 16 and {rows[i].component_id for i in (0, 1, 2, 6)} == {0}
    assert rows[8].component_id == rows[9].component_id == 8


def test_targets_stop_at_the_limit_and_times_invert_the_schedule(spark):
    rows = [(s, size, size * 7919 + i) for s, size, n in (("a", 5, 30), ("b", 3, 700), (None, 4, 300)) for i in range(n)]
    found = mixing.mix_sources(spark.createDataFrame(rows, "source string, size long, key long")).collect()
    sizes = {s: sum(r[1] for r in rows if r[0] == s) for s in ("a", "b", None)}
    rest = sum(sizes.values()) - 3 * sizes["a"]
    wanted = {"a": 3 * sizes["a"], "b": rest * 2 / 3, None: rest / 3}
    for source, target in wanted.items():
        own = [r for r in found if r.source == source]
        assert own[0].target == pytest.approx(target)
        assert abs(sum(r.size * len(r.times) for r in own) - target) <= 5
    early = [t < 0.5 for r in found if r.source == "a" for t in r.times]
    assert 0.55 < sum(early) / len(early) < 0.70  # the weight falls from 7.5 to 2.5: 62.5 % in the first half


def test_windows_are_filled_as_closely_as_brute_force():
    draw = random.Random(5)
    for _ in range(200):
        lengths = [draw.randrange(1, 20) for _ in range(draw.randrange(1, 9))]
        stock = {n: lengths.count(n) for n in sorted(set(lengths), reverse=True)}
        used = subset_packing.fill_window(stock, max(lengths), 20)
        assert all(count <= stock[n] for n, count in used.items())
        others = sorted(lengths)[:-1]
        best = max(s for s in (sum(n for i, n in enumerate(others) if pick >> i & 1) for pick in range(1 << len(others)))
                   if s + max(lengths) <= 20)
        assert sum(n * count for n, count in used.items()) == best + max(lengths)


def test_packed_pieces_give_back_every_id(spark, docs):
    encoder = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER))
    rows = packing.pack_texts(docs, window=64).collect()
    sequences, texts = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0) and len(r.ids) == r.length
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        sequences[r.sequence_id] = r.offset + r.length
        texts.setdefault(r.doc_id, {}).setdefault(r.start, r.ids)
    assert max(sequences.values()) <= 64
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = [i for start in sorted(texts[doc_id]) for i in texts[doc_id][start]]
        assert ids == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_are_encoded_as_in_the_whole_text():
    encoder, draw = tokens.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER)), random.Random(2)
    texts = ["".join(draw.choices("     \n\t a'sd12.,!é漢|>\x1c\u0085 ", k=draw.randrange(14))) for _ in range(3000)]
    texts += ["a <|endoftext|> b<|endoftext|>.  c", "it's 's' don't, I'll"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_main_text_leaves_out_what_is_beside_the_article():
    page = """<html><head><title>T</title><script>var a="</p>";</script></head><body><header><h1>Site</h1></header>
      <div class="cookie-notice">We use cookies</div><div class="content"><h1>Title &amp; more</h1>
      <p>First   paragraph of the article<br>with a good many words.</p><p>Short.<div class="ad">Buy</div>
      <p>Second <b>par</b>agraph, long enough to be content of the page.</div><div id="comments"><p>Nice article, thank
      you very much for writing it all up</div><ul class="menu"><li>a<li>b</ul><footer>c</footer></body>"""
    assert main_text.main_text(page) == ("Title & more\nFirst paragraph of the article with a good many words.\nShort.\n"
                                         "Second paragraph, long enough to be content of the page.")
    assert [main_text.main_text(p) for p in (None, "", "<p>", "a<p>b")] == ["", "", "", "a\nb"]


def test_names_around_or_inside_the_article_do_not_hide_it():
    body = "<p>A first paragraph with a good many words in it.</p><h2 id='related-work'>Related work</h2><p>More words, enough of them to be content.</p>"
    wanted = "A first paragraph with a good many words in it.\nRelated work\nMore words, enough of them to be content."
    for start, end in (("<div class='has-sidebar'>", "</div>"), ("<form id='page'>", "</form>"), ("<article>", "</article>")):
        page = f"<body>{start}<div>{body}</div><div class='sidebar'>Other pages</div>{end}</body>"
        assert main_text.main_text(page) == wanted


def test_titles_and_parts_beside_the_largest_section_stay():
    long, short = "Many words of the article. " * 17, "The last part of the article, which is shorter than the first."
    page = f"<body><nav>Home</nav><div><main><h1>Title</h1><div><p>{long}</p></div><div><p>{short}</p></div></main></div></body>"
    assert main_text.main_text(page) == f"Title\n{long.strip()}\n{short}"
    page = f"<body><div>Home</div><main><h1>Title</h1><div><p>{long}</p><p>{long}</p></div></main></body>"
    assert main_text.main_text(page) == f"Title\n{long.strip()}\n{long.strip()}"


def test_flat_pages_lose_menu_copyright_and_comments():
    long = "Many words of the article, which lies right in the body of the page."
    page = f"""<body><ul><li><a href='/'>Home</a><li><a href='/n'>News</a><li><a href='/c'>Contact</a></ul><h1>Title</h1>
      <p>{long}</p><p>Short one.</p><p>{long}</p><p>&copy; 2024</p><div><p>Nice article, thank you for writing it all up!</p></div></body>"""
    assert main_text.main_text(page) == f"Title\n{long}\nShort one.\n{long}"


def test_parts_of_an_article_may_be_about_searching_or_sharing():
    long = "Many words of the article, enough of them to be content of the page."
    page = f"""<body><article><h1>Title</h1><p>{long}</p><section class='search-engines'><h2 class='search-title'>Engines</h2>
      <p>{long}</p></section><div class='related-posts'><a href='/a'>One</a><a href='/b'>Two</a></div>
      <div class='comment-list'><p>{long}</p></div></article></body>"""
    assert main_text.main_text(page) == f"Title\n{long}\nEngines\n{long}"


def test_columns_named_like_those_of_an_operator_stay(spark):
    rows = spark.createDataFrame([(1, "mail a@b.org", 7, "mine"), (2, None, 8, None)],
                                 "doc_id long, text string, quality_chances int, replaced string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert sorted(map(tuple, quality.keep_good(rows, labels).collect())) == sorted(map(tuple, rows.collect()))
    new = pii.replace_personal_data(rows)
    assert new.columns == [*rows.columns, "replaced_"]
    assert {r.doc_id: (r.replaced, len(r.replaced_)) for r in new.collect()} == {1: ("mine", 1), 2: (None, 0)}


def test_grades_are_learned_and_thresholds_rise():
    draw = random.Random(4)
    marks = {0: "zzz", 1: "bad", 2: "fine"}
    grades = np.array([draw.randrange(3) for _ in range(600)])
    features = [quality.text_features(" ".join([marks[g], *(f"w{draw.randrange(50)}" for _ in range(12))])) for g in grades]
    weights, thresholds = quality.fit_grades(features[:400], grades[:400])
    scores = np.array([weights[f].sum() for f in features[400:]])
    assert thresholds[0] < thresholds[1]
    assert np.mean((scores[:, None] > thresholds).sum(axis=1) == grades[400:]) > 0.95
    assert len(quality.text_features(None)) == len(quality.text_features(""))


def test_texts_with_few_or_many_toxic_words_are_told_from_clean_ones():
    draw, features, grades = random.Random(8), [], []
    for i in range(1600):
        kind = ("clean", "clean", "toxic", "poor")[i % 4]
        words = [f"w{draw.randrange(300)}" for _ in range(40)]
        if kind == "toxic":
            words += [f"bad{draw.randrange(30)}" for _ in range(draw.choice([1, 2, 20]))]
        if kind == "poor":
            words = [f"junk{draw.randrange(9)}" if draw.random() < 0.3 else w for w in words]
        features.append(quality.text_features(" ".join(words)))
        grades.append({"clean": (2, 2), "toxic": (1, 0), "poor": (0, 1)}[kind])
    grades, places = np.array(grades), np.arange(1600)
    models, limit = quality.fit_and_set_limit(features[:1200], grades[:1200], places[:1200] // 4 % 4 == 0)
    kept = np.array([quality.grade_chances(f, models)[-1] >= limit for f in features[1200:]])
    shares = [kept[grades[1200:, 0] == grade].mean() for grade in range(3)]
    assert shares[0] < 0.02 and shares[1] < 0.05 and shares[2] > 0.97
    assert quality.fit_and_set_limit([], np.empty((0, 2), int), np.empty(0, bool))[1] == 0


def test_every_rated_text_is_learned_from(spark):
    share = F.pmod(F.xxhash64(F.col("id"), F.lit("share")), F.lit(4))
    toxic = {r.id for r in spark.range(400).where(share == 1).orderBy("id").limit(4).collect()}
    # Made-up texts; only four of them hold the toxic word.
    docs = spark.createDataFrame([(i, " ".join([f"w{i % 7}", f"v{i % 5}", "rot" if i in toxic else "fine"])) for i in range(400)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i in range(400)], "doc_id long, quality int, toxic int")
    models, limit = quality.learn_grades(docs, labels, 100)
    word = quality.text_features("rot")
    assert all(weights[word].min() < 0 for weights, _ in models)
    kept = {i for i, text in docs.collect() if quality.grade_chances(quality.text_features(text), models)[-1] >= limit}
    assert len(kept) > 380 and 0 < limit < 1
    assert all(np.array_equal(a, b) for a, b in zip(np.hstack(models[0]), np.hstack(quality.learn_grades(docs, labels, 100)[0][0])))


def test_surrogates_are_distinct_consistent_and_alike(spark):
    texts = [f"mail a{i % 30}@b.org from 10.0.0.{i % 30 + 1} now" for i in range(60)]
    texts += ["Frau Anna Keller came. Keller left.", "Nothing to hide, version 2.0", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r.doc_id: r for r in pii.replace_personal_data(rows).collect()}
    changed = {}
    for i, text in enumerate(texts[:-3]):
        for (_, _, kind, value), r in zip(surrogates.find_entities(text), new[i].replaced):
            assert changed.setdefault((kind, value), r.surrogate) == r.surrogate and value not in new[i].text
            assert new[i].text[r.start:r.start + len(r.surrogate)] == r.surrogate
    assert len(changed) == len(set(changed.values())) == 62
    assert [new[len(texts) - i].text for i in (3, 2, 1)] == texts[-3:]
    card = surrogates.surrogate("card", "4111 1111 1111 1111", 0, b"k")
    assert surrogates.luhn_digit(card.replace(" ", "")[:-1]) == card[-1] and card[4] == " "


@pytest.mark.parametrize("text, values", [  # made-up names and credentials
    ("Mr McDonald left", ["McDonald"]), ("Ms O'Neil left", ["O'Neil"]), ("Dr Jean-Luc Picard left", ["Jean-Luc", "Picard"]),
    ("Mr John Paul Smith left", ["John", "Paul", "Smith"]), ("DB_PASSWORD=hunter2x", ["hunter2x"]),
    ("client_secret: abc123def", ["abc123def"]), ("access_token=abc123def", ["abc123def"])])
def test_common_forms_of_names_and_secrets_are_found(text, values):
    assert [value for _, _, _, value in surrogates.find_entities(text)] == values


@pytest.mark.parametrize("text", [  # made-up runs of digits around a card number for tests
    "2021 4111 1111 1111 1111", "2021-4111-1111-1111-1111", "4111 1111 1111 1111 123", "no 12 2021 4111 1111 1111 1111."])
def test_card_numbers_are_found_among_other_digits(text):
    assert [value.replace("-", " ") for _, _, kind, value in surrogates.find_entities(text) if kind == "card"] == [
        "4111 1111 1111 1111"]


def test_phone_numbers_in_other_digits_are_replaced(spark):
    text = "call 555-010-1234".translate({48 + i: 0x660 + i for i in range(10)})  # a made-up number
    row = pii.replace_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [r.kind for r in row.replaced] == ["phone"] and text[5:] not in row.text


def test_short_addresses_all_get_surrogates(spark):
    """Version numbers look like addresses; here every one of single digits occurs, so that none of them is free."""
    values = [(".".join(digits),) for digits in itertools.product("123456789", repeat=4)]
    entities = spark.createDataFrame(values, "value string").select(F.lit("ip").alias("kind"), "value")
    found = {r.surrogate for r in pii.assign_surrogates(entities).collect()}
    assert len(found) == len(values) and not found & {v for v, in values}


def test_search_equals_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = np.round(draw.normal(0, 9, (400, 8)))
    vectors[100:160] = vectors[99]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    matches = vector_search.top_matches(table, F.col("id") % 20 == 0, pivots=5)
    found = matches.collect()
    assert matches.count() == len(found) and matches.where("rank = 1").count() == 20
    wanted = []
    for i in range(0, 400, 20):
        order = [j for j in np.lexsort((np.arange(400), -(vectors @ vectors[i]))) if j != i][:5]
        wanted += [(i, rank, int(j), int(vectors[j] @ vectors[i])) for rank, j in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == wanted


def test_languages_and_their_shares():
    words = {"x": "the and with that this from have", "y": "der und mit das dieser von haben"}
    draw = random.Random(7)
    text = {lang: " ".join(draw.choices(w.split(), k=400)) for lang, w in words.items()}
    counts = np.stack([language_mixture.trigram_counts(t) for t in text.values()], 1) + 0.5
    model = counts / counts.sum(axis=0)
    assert language_mixture.infer_languages(text["y"], model) == {1: 1.0}
    mixed = language_mixture.infer_languages(text["x"][:600] + " " + text["y"][:1400], model)
    assert list(mixed) == [1, 0] and mixed[1] == pytest.approx(0.7, abs=0.06)
    assert [language_mixture.infer_languages(t, model) for t in (None, "", "12 %")] == [{}, {}, {}]
