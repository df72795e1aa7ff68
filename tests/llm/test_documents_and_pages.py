import hashlib
import random

import pytest

from quarry.llm import decontamination, html_text, merkle, mixing, warc
from quarry.workspace import fresh_dir

PROSE = "Some long sentence of prose that tells a story, with commas, and goes on for a while. " * 3


def test_main_text(spark, small_dir):
    scorer = html_text.fit(spark.read.parquet(f"{small_dir}/pages.parquet"))
    pages = [
        ("<body><header><div>Site</div><ul><li><a href=x>Home</a><li><a>News</a></ul></header><div class='cookie-banner'>We use cookies</div>"
         f"<div class=post><h1>Title &amp; more</h1><p>{PROSE}<p>End.<script>'</p>'</script></div><div class='comments'><p>{PROSE}</p></div><footer>(c)</footer>",
         f"Title & more\n{PROSE.strip()}\nEnd."),
        ("<main><p>Hello <b>bold</b>&nbsp;\n x</p><aside>no</aside></main>", "Hello bold x"),
        ("<div>" * 2000 + "deep", "deep"), ("", ""), (None, ""),
        # One word of a name says nothing about the element if the others change its meaning.
        *((f"<body><nav><a href=x>Home</a></nav>{start}<h1>Title</h1><p>{PROSE}</p></{start[1:].split()[0]}>"
           f"<div class='site-sidebar'><p>{PROSE}</p></div></body>", f"Title\n{PROSE.strip()}")
          for start in ("<div class='content no-sidebar'>", "<article class='post tags-science'>", "<div class='entry comments-open'>")),
    ]
    docs = spark.createDataFrame([(i, html, "old") for i, (html, _) in enumerate(pages)], "page_id int, html string, text string")
    got = {r["page_id"]: r["text"] for r in html_text.with_main_text(docs, scorer).collect()}
    assert got == {i: text for i, (_, text) in enumerate(pages)}


@pytest.mark.parametrize("chunk_chars", [1, 7, 1 << 20])
def test_archives_round_trip(spark, chunk_chars):
    rows = [(1, "u\r\nx", "a\r\n\r\nb" * 50), (2, None, "a\r\n\r\nb" * 50), (3, "x", None), (4, "x", ""), (5, "é", "é\r\n" * 99 + "\r\n\r\n"),
            (7, "z", "same but short"), (8, "z", "same but short"), (2, None, "a\r\n\r\nb" * 50), (None, "n", "a\r\n\r\nb" * 50)]
    path = fresh_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, chunk_chars=chunk_chars)
    got = sorted(tuple(r)[2:] + (r["page_id"] or 0,) for r in warc.read_archives(spark, path).fillna(0, ["refers_to"]).collect())
    want = []
    for i, _, html in rows:
        raw = (html or "").encode()
        again = len(raw) >= 100 and i in (2, None)
        want.append((len(raw), hashlib.sha256(raw).hexdigest(), "revisit" if again else "response", 1 if again else 0, i or 0))
    assert got == sorted(want)


def test_benchmark_items_with_other_values(spark):
    item = "A train leaves Oldtown at 9 and travels 120 km in 3 hours. How fast does the train from Oldtown go?"
    other = item.replace("Oldtown", "Newbury").replace("120", "300").replace(" 9 ", " 7 ")
    docs = [(1, f"so: {item} yes"), (2, f"here, {other}"), (3, "nothing of the kind stands in this one"), (4, None), (5, ""), (1, f"so: {item} yes")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    got = {r["doc_id"]: r["exact"] for r in decontamination.contaminated(docs, items).collect()}
    assert got == {1: True, 2: False}
    assert sorted(r["doc_id"] for r in decontamination.without_contaminated(docs, items).collect()) == [3, 4, 5]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0


def test_several_variants_of_an_item_in_one_document(spark):
    item = "A train leaves Oldtown at 9 and travels 120 km in 3 hours. How fast does the train from Oldtown go?"
    variants = [item.replace("Oldtown", town).replace("120", str(km)).replace(" 9 ", f" {km % 11} ").replace(" 3 ", f" {km % 7} ")
                for town, km in (("Newbury", 300), ("Ashford", 250), ("Milton", 410))]
    mixed = " and then ".join(" ".join(v.split()[i * 7:i * 7 + 7]) for i, v in enumerate(variants))
    docs = [(1, " ".join(variants[:2])), (2, "\n".join(f"{i}. {v}" for i, v in enumerate(variants))), (3, mixed),
            (4, variants[0].replace("and travels", "and then slowly travels") + " " + variants[1]), (None, variants[2]), (None, "other")]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    got = {r["doc_id"]: (r["share"], r["exact"]) for r in decontamination.contaminated(docs, items, min_share=0.7).collect()}
    assert got.keys() == {1, 2, 4, None} and got[1] == got[2] == got[None] == (1, False)


def test_leaks_equal_a_search_of_every_pair(spark):
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bcdfgh" for b in ("a", "e", "ox")]
    common = "which of the following is true about"
    texts = {i: " ".join(rng.choices(words, k=n)) for i, n in enumerate([1, 2, 3, 4, 5, 6, 9, 14])}
    texts |= {i: f"{common} {' '.join(rng.choices(words, k=rng.randrange(9)))}".strip() for i in range(8, 40)}
    docs = {}
    for d in range(120):
        parts = [" ".join(rng.choices(words, k=rng.randrange(12))), common, texts[rng.randrange(40)]]
        held = texts[rng.randrange(40)].split()
        held[rng.randrange(len(held))] = "changed"
        docs[d] = " ".join(rng.sample([*parts, " ".join(held)], 4))

    def windows(text, n):
        w = text.split()
        return [tuple(w[i:i + n]) for i in range(len(w) - n + 1)]

    want = {}
    for i, item in texts.items():
        own = windows(item, min(5, len(item.split())))
        for d, text in docs.items():
            there = set(windows(text, len(own[0])))
            share = sum(w in there for w in own) / len(own)
            if share >= 0.8:
                want[d, i] = share
    got = decontamination.contaminated(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                                       spark.createDataFrame(list(texts.items()), "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]): r["share"] for r in got.collect()} == want


def test_tree_fingerprints_locate_edits():
    words = [f"w{i * 7919}" for i in range(3000)]
    text = " ".join(words)
    changed = " ".join(words[:1500] + ["other"] + words[1501:])
    one, two = merkle.fingerprint(text), merkle.fingerprint(changed)
    assert merkle.likeness(one, one) == 1 > merkle.likeness(one, two) > 0.9
    assert 1 <= len(merkle.changed_branches(one, two)) <= 3 and merkle.changed_branches(one, one) == []
    assert merkle.fingerprint(None) == merkle.fingerprint("") != merkle.fingerprint(" ")


@pytest.mark.parametrize("n_words", [2_000, 20_000, 100_000])
def test_scattered_edits_leave_most_branches_of_long_texts(n_words):
    words = [f"w{i * 7919 % 100_003}" for i in range(n_words)]
    changed = [f"new{i}" if i % 100 == 50 else w for i, w in enumerate(words)]
    one, two = (merkle.fingerprint(" ".join(x)) for x in (words, changed))
    assert 0.75 < merkle.likeness(one, two) < 1
    assert n_words / 100 / 2 < len(merkle.changed_branches(one, two)) < n_words / 100 * 2
    part = merkle.fingerprint(" ".join(words[500:700]))
    assert merkle.likeness(part, one) > 0 and len(merkle.changed_branches(part, one)) <= 3


@pytest.mark.parametrize("text", ["".join(chr(0x4E00 + i * i * 7919 % 20_000) for i in range(20_000)), "ab" * 30_000, "a" * 60_000,
                                  "to be or not " * 5_000, " " * 60_000])
def test_leaves_stay_small_without_spaces_or_changes(text):
    one, two = merkle.fingerprint(text), merkle.fingerprint(text[:9_000] + "x" + text[9_000:])
    n_leaves = len(one.split(":")[2]) // 6
    assert n_leaves >= len(text.encode()) / 600
    assert 0.8 < merkle.likeness(one, two) < 1


def test_next_documents_across_partitions(spark):
    texts = {i * 3: f"document number {i} " * (i % 7) for i in range(100)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: r for r in merkle.compared_with_next(docs).collect()}
    assert len(got) == 100
    for i, text in texts.items():
        after = texts.get(i + 3, texts[0])
        assert got[i]["edited_text"] == merkle.edited(text, after)
        assert got[i]["near_next"] == merkle.likeness(merkle.fingerprint(text), merkle.fingerprint(after))
    odd = spark.createDataFrame([(None, None), (1, "a"), (1, "b"), (1, "b")], "doc_id long, text string")
    assert merkle.compared_with_next(odd).count() == 4 and merkle.compared_with_next(odd.limit(0)).count() == 0


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), ("c", 990), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # b stops at 30 and the missing source at 0; a and c share the rest, 1970, as 1 to 3.
    assert got == pytest.approx({"a": 492.5, "b": 30, "c": 1477.5, None: 0})


def test_mixture_meets_its_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), f"s{i % 3}", "x") for i in range(900)] + [(1000, None, None, "x"), (1001, "", "s0", "x"), (5, "w " * 6, "s2", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy string")
    mix = mixing.mixture(docs).collect()
    assert len(mix) == len(rows) and all(r["taken"] <= 3 * r["size"] for r in mix)
    for source in ("s0", "s1", "s2", None):
        own = [r for r in mix if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 2
    again = mixing.mixture(docs.repartition(7)).collect()
    assert sorted((r["row_hash"], r["copies"]) for r in again) == sorted((r["row_hash"], r["copies"]) for r in mix)
    out = mixing.mixed(docs)
    assert out.count() == sum(r["copies"] for r in mix) and out.columns == docs.columns
    assert mixing.mixture(docs.limit(0)).count() == 0 and mixing.mixed(docs.limit(0)).count() == 0


def test_mix_repeats_longer_documents_first_and_shares_copies_of_equal_rows(spark):
    rows = [(i, "w " * (2 if i % 2 else 50), "a") for i in range(4000)] + [(i, "w " * 30, "b") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(-1, "w w w", "c")] * 500, "doc_id long, text string, row_hash string")
    mix = mixing.mixture(docs, source="row_hash", weights=(2, 1, 1)).collect()
    once = {s: [r for r in mix if r["source"] == s] for s in "abc"}
    for own in once.values():
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= max(r["size"] for r in own) / 2
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
    mean = [sum(r["copies"] for r in once["a"] if r["size"] == n) / 2000 for n in (50, 2)]
    assert mean[0] > mean[1] + 0.05
    # The mix itself takes the same rows, whatever the columns are called.
    out = mixing.mixed(docs, source="row_hash", weights=(2, 1, 1)).groupBy("doc_id").count().collect()
    want = {}
    for r in mix:
        want[r["doc_id"]] = want.get(r["doc_id"], 0) + r["copies"]
    assert {r["doc_id"]: r["count"] for r in out} == {k: n for k, n in want.items() if n}
