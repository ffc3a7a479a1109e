"""Corpus operators against brute force on small rows made up for these tests."""

import hashlib
import os
import re
import tempfile
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pvforecast.llm import (
    decontamination, exact_dedup, html_text, language, licenses, line_dedup, mixing, near_dedup, token_counts, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def shingles(text):
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def made_up_texts():
    """Copies, edited copies, shared lines, blanks, nulls, long and non-Latin texts."""
    rng = np.random.default_rng(1)
    vocabulary = [f"w{k}" for k in range(400)] + ["Été", "ÉTÉ", "straße"]

    def prose(n):
        return " ".join(rng.choice(vocabulary, n))

    base = prose(80).split()
    edited = []
    for k in range(25):
        words = list(base)
        for at in rng.choice(80, k % 7, replace=False):
            words[at] = f"edit{k}-{at}"
        edited.append(" ".join(words))
    shared = "  A line that several documents hold, with Capitals \t"
    return [None, "", " \n\t", "one two", "ONE two", "\n".join([prose(9), shared]), shared.lower() + "\n\n" + shared,
            f"{shared}\n{prose(5)}", prose(30_000), "x" * 100_000, *edited, edited[0].upper(), edited[0]]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(
        [(k, t, "en", f"s{k % 3}" if k % 5 else None, len(t or "")) for k, t in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(documents, texts, nothing):
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r[0]: tuple(r[1:]) for r in near_dedup.near_duplicates(documents).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in enumerate(sets)}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_shared_lines(documents, texts, nothing):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(LOWER)

    holders = {}
    for k, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(k)
    expected = {}
    for k, text in enumerate(texts):
        lines = (text or "").split("\n")
        expected[k] = "\n".join(x for x in lines if not (
            len(key(x)) >= 20 and len(holders[key(x)]) >= 3 and max(holders[key(x)]) != k))
    clashing = documents.withColumn("keeps", F.lit(1)).withColumn("n_lines", F.lit(1))
    assert {r["doc_id"]: r["text"] for r in line_dedup.drop_shared_lines(clashing).collect()} == expected
    assert line_dedup.drop_shared_lines(nothing).count() == 0


@pytest.mark.parametrize("digest", [exact_dedup.full_digest, lambda text: (F.char_length(text) % 3).cast("string")],
                         ids=["sha256", "clashing"])
def test_exact_copies_in_two_arrivals(spark, documents, texts, digest, monkeypatch):
    monkeypatch.setattr(exact_dedup, "COPIES_TOGETHER", 2)
    table, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    for part in (documents.where("doc_id % 2 = 0"), documents.where("doc_id % 2 = 1")):
        part.write.mode("append").parquet(table)
        kept = exact_dedup.kept_documents(spark.readStream.schema(SCHEMA).parquet(table), state, digest)
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault((text or "").translate(LOWER), []).append(k)
    expected = {k: (max(g), len(g), k == max(g), hashlib.sha256(t.encode()).hexdigest())
                for t, g in groups.items() for k in g}
    got = exact_dedup.resolve_copies(spark.read.parquet(table), kept, digest).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected


def test_exact_copies_read_late_files_with_old_time_stamps(spark):
    folder, state = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    for k, age in enumerate((0, 30 * 86400)):
        part = f"{folder}/documents.parquet/part-{k}.parquet"
        os.makedirs(os.path.dirname(part), exist_ok=True)
        pd.DataFrame({"doc_id": [k], "text": [f"text {k}"], "lang": "en", "source": "s", "n_chars": [6]}).to_parquet(part)
        os.utime(part, (time.time() - age,) * 2)
        kept = exact_dedup.kept_documents(exact_dedup.stream_documents(spark, folder), state)
    assert exact_dedup.resolve_copies(spark.read.parquet(f"{folder}/documents.parquet"), kept).count() == 2


def test_second_line_hash_does_not_follow_from_the_first(spark):
    line = "a line of more than twenty characters"
    hashes = line_dedup.line_hashes(spark.createDataFrame([(1, line)], "doc_id bigint, text string"))
    assert hashes.where(F.col("check") == F.xxhash64(F.lit(line), F.lit(1))).count() == 0


def test_benchmark_items(spark, documents, texts, nothing):
    long = WORD.findall(texts[8])
    items = [(1, " ".join(long[500:530])), (2, " ".join(long[9000:9024] + ["other"] * 6)),
             (3, " ".join(long[100:110] + ["other"] * 9)), (4, "one two"), (5, None), (6, "")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    expected = {(k, i) for k, t in enumerate(texts) for i, item in items
                if shingles(item) and 100 * len(shingles(t) & shingles(item)) >= 75 * len(shingles(item))}
    found = decontamination.find_benchmark_items(documents, benchmark)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert decontamination.find_benchmark_items(nothing, benchmark).count() == 0
    assert decontamination.find_benchmark_items(documents, benchmark.limit(0)).count() == 0


def test_license_notices(spark, nothing):
    rows = [(k, f"{'word ' * k}{notice.upper()} and so on" * (k % 2 + 1)) for k, (_, notice) in enumerate(licenses.NOTICES)]
    templates = spark.createDataFrame(list(licenses.NOTICES), "license string, text string")
    found = licenses.find_notices(spark.createDataFrame([*rows, (99, "a licence of no kind"), (98, None)],
                                                        "doc_id bigint, text string"), templates)
    expected = {(k, name) for k, t in rows for name, notice in licenses.NOTICES
                if 100 * len(shingles(t) & shingles(notice)) >= 75 * len(shingles(notice))}
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == expected
    assert licenses.find_notices(nothing, templates).count() == 0


def test_whole_licenses_are_told_apart(spark):
    templates = licenses.license_templates()
    rows = [(k, f"{'word ' * k}{text} and so on", name) for k, (name, text) in enumerate(templates)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, name string")
    found = {}
    for r in licenses.find_notices(documents, spark.createDataFrame(templates, "license string, text string")).collect():
        found.setdefault(r["doc_id"], set()).add(r["license"])
    found[next(k for k, _, name in rows if name == "MPL-1.1")].remove("LicenseRef-All-Rights-Reserved")  # is part of its text
    assert found == {k: {name} for k, _, name in rows}


def test_short_notice_in_longer_text(spark):
    templates = spark.createDataFrame([("reserved", "All rights reserved.")], "license string, text string")
    documents = spark.createDataFrame([(1, "Some words. ALL rights\nreserved. More words follow here."), (2, "all rights reserved."),
                                       (3, "all rights"), (4, "not all rights are reserved. at all")], "doc_id bigint, text string")
    assert sorted(map(tuple, licenses.find_notices(documents, templates).collect())) == [
        (1, "reserved", 2, 1, 1), (2, "reserved", 0, 1, 1)]


def test_mixture_keeps_all_and_meets_weights(spark, nothing):
    documents = spark.createDataFrame([(k, "a b c", "big" if k % 10 else "small") for k in range(3000)],
                                      "doc_id bigint, text string, source string")
    copies = {(r["source"], r["doc_id"]): r["n"] for r in mixing.mix_sources(documents, max_repeats=1.5).groupBy(
        "source", "doc_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert len(copies) == 3000
    assert sum(n for (s, _), n in copies.items() if s == "big") == 2700
    assert abs(sum(n for (s, _), n in copies.items() if s == "small") - 450) <= 1
    assert mixing.mix_sources(nothing).count() == 0


def test_mixture_meets_an_entropy_and_spreads_passes(spark):
    sizes = {"a": 4000, "b": 1000, "c": 200}
    rows = [(k, "word " * 4, source) for source, n in sizes.items() for k in range(n)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    mixed = mixing.mix_sources(documents, target_entropy=0.9, max_repeats=20.0).toPandas()
    share = mixed.groupby("source").size() / len(mixed)
    assert -(share * np.log(share)).sum() == pytest.approx(0.9, abs=0.01)
    assert mixed.position.between(0, 1).all()
    assert not mixed.duplicated(["source", "doc_id", "copy"]).any()
    for _, part in mixed.groupby("source"):
        assert (np.histogram(part.position, 4, (0, 1))[0] / len(part) == pytest.approx(0.25, abs=0.06))


def test_scripts_without_spaces_are_not_repeated_more(spark):
    rows = [(k, "这是一个没有空格的句子" * 20, "zh") for k in range(200)] + [(200 + k, "a sentence with some spaces here " * 20, "en") for k in range(200)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), max_repeats=2.0)
    copies = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert max(copies.values()) / min(copies.values()) < 1.1


def test_token_counts_across_blocks(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], []
    for file, (size, kinds) in enumerate([(6000, 4), (400, 200), (1, 1), (50, 1)]):
        tokens = rng.integers(0, kinds, size).astype("<u2")
        rows += [(f"f{file}", k, x.tobytes()) for k, x in enumerate(np.split(tokens, np.sort(rng.integers(0, size, 1500))))]
        start = 0
        for end in [*np.flatnonzero(tokens == 0), *([size] if tokens[-1] else [])]:
            expected.append((f"f{file}", start, int(end) - start))
            start = int(end) + 1
    blocks = spark.createDataFrame(rows, "file string, block bigint, tokens binary")
    got = token_counts.token_counts(blocks, 0).select("file", "first_token", "n_tokens").collect()
    assert sorted(map(tuple, got)) == sorted(expected)


def test_documents_of_token_files_cross_byte_ranges(spark, tmp_path):
    rng = np.random.default_rng(4)
    expected = []
    for name, size in (("a", 5000), ("b", 1), ("c", 0), ("d", 64)):
        tokens = rng.integers(0, 30, size).astype("<u2")
        (tmp_path / name).write_bytes(tokens.tobytes() + b"x" * (name == "d"))  # a byte is no whole token
        ends = [*np.flatnonzero(tokens == 0), *([size] if size and tokens[-1] else [])]
        expected += [(name, int(b - a - 1)) for a, b in zip([-1, *ends[:-1]], ends)]
    blocks = token_counts.read_token_files(spark, str(tmp_path), range_bytes=33)
    got = token_counts.token_counts(blocks, 0).select(F.substring_index("file", "/", -1), "n_tokens")
    assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert token_counts.token_counts(blocks.where("block < 0"), 0).count() == 0
    nulls = spark.createDataFrame([("f", 0, None), ("f", 1, b"\1\0\0\0"), (None, 0, b"\1\0")], "file string, block bigint, tokens binary")
    assert [r["n_tokens"] for r in token_counts.token_counts(nulls, 0).collect()] == [1]


def test_models_on_held_out_documents(spark, small_dir, documents, nothing):
    data = small_dir.replace("sf0.001", "sf0.1")
    scores = toxicity.toxicity_scores(spark, data).where("held_out").join(
        spark.read.parquet(f"{data}/labels.parquet"), "doc_id").toPandas()
    flagged = scores[scores.predicted == 1]
    assert flagged.toxic.mean() > 0.95
    assert len(flagged) > 0.65 * scores.toxic.sum()
    languages = language.document_languages(spark, data).where("held_out").join(
        spark.read.parquet(f"{data}/documents.parquet"), "doc_id").toPandas()
    assert (languages.lang_pred == languages.lang).mean() > 0.98
    for rows in (documents, nothing):
        assert toxicity.score_toxicity(rows, None).count() == rows.count()
        assert language.identify_languages(rows, None).where("lang_pred != 'und'").count() == 0


def test_page_layouts_without_telling_names(spark, small_dir):
    """Layouts made up for the test: class names mislead or tell nothing, so a rule on names fails."""
    pages = spark.read.parquet(f"{small_dir.replace('sf0.001', 'sf0.01')}/pages.parquet")
    model = html_text.fit_extractor(pages)
    article = re.search("<article>(.*)</article>", pages.orderBy("page_id").first()["html"], re.S)[1]
    text = html_text.decode(page := html_text.Page(f"<div>{article}</div>"), np.ones(len(page.tags)))
    links = "<ul>" + "".join(f"<li><a href='/{k}'>Page {k}</a></li>" for k in range(6)) + "</ul>"
    layouts = {
        f"<body class='has-sidebar single-post'><nav>{links}</nav><article>{article}</article></body>": text,
        f"<body><div class='share-economy-post'>{article}</div><footer><p>Some words</p></footer></body>": text,
        f"<body><main class='c'>{article}</main><div class='q7'>{links}</div></body>": text,
        f"<body><article>{article}<p>Let <math><mi>x</mi></math> be.</p></article></body>": f"{text} Let x be.",
    }
    rows = spark.createDataFrame([(k, "u", html) for k, html in enumerate(layouts)], "page_id bigint, url string, html string")
    got = {r["page_id"]: r["text"] for r in html_text.extract_text(rows, model).collect()}
    assert [got[k] == expected for k, expected in enumerate(layouts.values())] == [True] * 4
    by_name = {r["page_id"]: r["text"] for r in html_text.extract_text(rows, None).collect()}
    assert sum(by_name[k] == expected for k, expected in enumerate(layouts.values())) < 4
    assert html_text.extract_text(rows.limit(0), model).count() == 0
    nested = rows.limit(1).withColumn("html", F.concat(F.repeat(F.lit("<div>"), 3000), F.lit(article)))
    assert html_text.extract_text(nested, model).where("text is not null").count() == 1


def test_page_text(spark, small_dir):
    html = ("<body><nav><a>Home</a></nav><div class='sidebar'>Side text here.</div><article><h1>Title</h1>"
            "<p>First &amp; best, of all the sentences.<p>x<b>y</b><br>z\n z<script>var a = '</p>'</script>"
            "</article><div class='comments'><p>Nice one, thanks for it.</p></div>")
    pages = spark.createDataFrame([(1, "u", html), (2, None, None), (3, "v", "")], "page_id bigint, url string, html string")
    model = html_text.fit_extractor(spark.read.parquet(f"{small_dir}/pages.parquet"))
    texts = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_text.extract_text(pages, model).collect()}
    assert texts == {1: ("Title First & best, of all the sentences. xy z z", 48), 2: ("", 0), 3: ("", 0)}


def test_pipeline_stages_keep_the_columns(spark, small_dir, nothing):
    for rows in (spark.read.parquet(f"{small_dir}/documents.parquet"), nothing):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, small_dir)
            assert rows.columns == nothing.columns
    assert {"copy", "position"} <= set(corpus_pipeline.STAGES[-1][1](spark, nothing, small_dir).columns)


def test_pipeline_drops_what_must_not_be_learnt(spark, small_dir, tmp_path):
    """Made-up documents beside real ones: copies, repeated rows, a benchmark passage, nulls and a toxic text."""
    real = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    item = spark.read.parquet(f"{small_dir}/benchmark.parquet").first()["text"]
    rng = np.random.default_rng(9)

    def prose():
        return " ".join(f"w{k}" for k in rng.integers(0, 5000, 90))

    text, clean = prose(), prose()
    toxic = real.join(labels.where("toxic = 1"), "doc_id").orderBy("doc_id").first()["text"]
    rows = [(10**6, text), (10**6 + 1, text + " more"), (10**6 + 2, clean), (10**6 + 2, clean), (10**6 + 3, f"{prose()} {item} {prose()}"),
            (10**6 + 4, None), (10**6 + 5, ""), (10**6 + 6, toxic)]
    made = spark.createDataFrame([(k, t, "en", "made-up", len(t or "")) for k, t in rows], SCHEMA)
    real.select(made.columns).union(made).write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.read.parquet(f"{small_dir}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    stays = corpus_pipeline.run(spark, str(tmp_path)).where("doc_id >= 1000000 and copy = 1")
    assert sorted(r["doc_id"] - 10**6 for r in stays.collect()) == [0, 2, 4, 5]
