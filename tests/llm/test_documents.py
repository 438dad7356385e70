"""Quality scores, boilerplate lines, benchmark hits and the pipeline that joins them."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from cellwise.llm.decontamination import benchmark_contamination, contaminated, with_benchmark_hits, without_contaminated
from cellwise.llm.line_dedup import documents_without_boilerplate, drop_boilerplate
from cellwise.llm.quality import document_quality, fit, with_scores


def folded(text):
    low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected_hits(docs, items, window=13):
    windows = {}
    for name, text in items:
        words = folded(text)
        for i in range(max(1, len(words) - window + 1) if words else 0):
            windows.setdefault(tuple(words[i:i + window]), set()).add(name)
    out = {}
    for i, text in docs:
        words, hit, names = folded(text), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if (found := windows.get(tuple(words[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    names |= found
        names = sorted(str(n) for n in names if n is not None)
        out[i] = (len(words), len(hit), len(names), hashlib.sha256(",".join(names).encode()).hexdigest(),
                  bool(hit) and 20 * len(hit) >= len(words))
    return out


def test_contamination_on_tables(spark, small_dir):
    docs, items = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    got = {r[0]: tuple(r)[1:] for r in benchmark_contamination(spark, small_dir).collect()}
    want = expected_hits(docs.select("doc_id", "text").collect(), items.select("item_id", "text").collect())
    assert got == want and any(x[1] for x in want.values())


@pytest.mark.parametrize("in_a_pass", [1, 10**6])
def test_contamination_of_odd_texts(spark, in_a_pass):
    # Texts made up for the test.
    long = " ".join(f"word{i}" for i in range(30))
    items = [("a", long), ("b", "Short item"), ("b", "short ITEM"), (None, "nameless one"), ("c", None), ("d", "..."),
             ("e", " ".join(f"word{i}" for i in range(5, 18)))]
    texts = [None, "", "...", "a short, item", f"x {long} y", " ".join(long.split()[:12]), " ".join(long.split()[4:17]),
             "Nameless: one! short item nameless one", "a b " * 40_000 + long, long, long]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    bench = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    hits = with_benchmark_hits(docs, bench, bytes_in_a_pass=in_a_pass)
    got = {r.doc_id: (r.found.n_words, set(r.found["items"])) for r in hits.collect()}
    want = expected_hits(enumerate(texts), items)
    assert {i: (n, len(names)) for i, (n, names) in got.items()} == {i: (w[0], w[2]) for i, w in want.items()}
    assert {r.doc_id: (r.n_words, r.n_hit, r.contaminated) for r in contaminated(docs, bench).collect()} == {
        i: (w[0], w[1], w[4]) for i, w in want.items()}
    # Columns named like those of the results keep their values in documents that stay.
    named = docs.selectExpr("*", "'a' AS found", "'b' AS items", "'c' AS n_words", "'d' AS n_hit")
    assert sorted(map(tuple, without_contaminated(named, bench).drop("text").collect())) == [
        (i, "a", "b", "c", "d") for i, w in sorted(want.items()) if not w[4]]
    assert contaminated(named, bench).where("contaminated").count() == sum(w[4] for w in want.values())
    assert contaminated(docs, bench.limit(0)).where("n_hit > 0").count() == 0
    assert contaminated(docs.limit(0), bench).count() == 0


def expected_lines(rows, ratio, least):
    total, pages = Counter(r[1] for r in rows), Counter()
    for _, site, text in rows:
        pages.update({(site, line.strip(" ")) for line in (text or "").split("\n")})
    common = {k for k, n in pages.items() if k[1] and n >= least and n > ratio * total[k[0]]}
    out, whole = {}, set()
    for i, site, text in sorted(rows, key=lambda r: r[0]):
        lines = [] if text is None else text.split("\n")
        kept = [x for x in lines if (site, x.strip(" ")) not in common]
        lost = (site, frozenset(x.strip(" ") for x in lines if (site, x.strip(" ")) in common))
        size = [sum(len(x.strip(" ")) for x in part) for part in (kept, lines)]
        if size[0] < 0.25 * size[1] and lost not in whole:  # the first page of its kind
            whole.add(lost)
            kept = lines
        out[i] = (None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept))
    return out


def test_boilerplate_on_tables(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "source", "text").collect()
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in documents_without_boilerplate(spark, small_dir).collect()}
    assert got == expected_lines(rows, 0.05, 5)


def test_boilerplate_of_odd_pages(spark):
    texts = [None, "", "\n\n", "menu", "menu\nfirst", " menu \nsecond\n", "menu\nmenu", "a\nmenu\nb", "c\n\nmenu"]
    rows = [(i, site, t) for site in (None, "s", "t") for i, t in enumerate(texts, {None: 0, "s": 20, "t": 40}[site])]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, source string, text string, site int, lines int")
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_boilerplate(docs, ratio=0.3).collect()}
    assert got == expected_lines(rows, 0.3, 5) and got[3] == ("menu", 1, 0) and got[6] == ("", 2, 2)
    assert drop_boilerplate(docs.limit(0)).count() == 0


def test_menus_go_and_copied_articles_stay_once(spark):
    # Pages made up for the test: a site of long menus and short texts, and one where many pages copy an article.
    menu = "\n".join(f"Menu entry number {i}" for i in range(12))
    article = "\n".join(f"Sentence {i} of an article that many pages copy." for i in range(8))
    pages = [("menus", f"{menu}\nText {i}.") for i in range(100)]
    pages += [("copies", f"menu\n{article}")] * 30 + [("copies", f"menu\nA page about subject {i}.") for i in range(70)]
    rows = [(i, *page) for i, page in enumerate(pages)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").repartition(5)
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in drop_boilerplate(docs).collect()}
    assert got == expected_lines(rows, 0.05, 5)
    assert got[0][0] == pages[0][1] and all(got[i][0] == f"Text {i}." for i in range(1, 100))
    assert got[100][0] == pages[100][1] and got[130][0] == "A page about subject 0."


def test_quality_of_held_out_documents(spark, middle_dir):
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{middle_dir}/labels.parquet").collect()}
    rows = document_quality(spark, middle_dir).collect()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    judged = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and labels.get(r.doc_id) is not None]
    assert len(judged) > 50 and sum(a == b for a, b in judged) / len(judged) > 0.93


def test_quality_without_text_or_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "x"), (4, "some words " * 30_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(1, 5)], "doc_id long, quality int, text int")
    for known in (labels, labels.limit(0)):
        scores = [r.s for r in with_scores(docs, fit(docs, known), score="s").collect()]
        assert len(scores) == 4 and all(0 <= s <= 1 for s in scores)


def test_pipeline(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept.count(), stage(spark, kept, small_dir)
        assert kept.columns == docs.columns and 0.5 * before < kept.count() <= before, name
    packed = corpus_pipeline.run(spark, small_dir)
    assert packed.select("doc_id").distinct().count() == kept.count()
