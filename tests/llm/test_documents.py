"""Text operators against plain Python versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import byte_pairs, exact_dedup, exact_search, language_id, mixing, near_dedup
from pickwise.llm import page_text, repeated_strings, secret_scan, token_files
from pickwise.llm.language_model import Network
from pickwise.llm.pretokens import read_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, kept string"
WORDS = "and the of river stone añade über x1 token night".split()


def made_up_texts() -> list[str | None]:
    rng = random.Random(5)
    long = [" ".join(rng.choice(WORDS) + str(rng.randint(0, 99)) for _ in range(80)) for _ in range(12)]
    edited = [t.replace("river", "lake", 1) + " end" for t in long[:5]]
    odd = [None, "", "  \n\t ", "a", "A", "one two three", "ONE two three", "é" * 60, "<|endoftext|> 's", "ab" * 3000]
    return long + edited + [long[0], long[0].upper()] + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 3, t, "en", None if i % 5 == 0 else f"s{i % 3}", None, 7, "x") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA)


def by_id(frame) -> dict:
    return {r["doc_id"]: r for r in frame.collect()}


def texts_of(docs) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text)


def test_exact_copies(docs):
    texts, found = texts_of(docs), by_id(exact_dedup.mark_copies(docs))
    for i, text in texts.items():
        same = [j for j, other in texts.items() if lower(other) == lower(text)]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(same), len(same), i == max(same))
    twice = exact_dedup.keep_last_copies(docs.union(docs))
    assert sorted(r["doc_id"] for r in twice.collect()) == sorted(i for i, r in found.items() if r["kept"])
    assert twice.columns == docs.columns


def test_tokens_equal_the_tokenizer(docs, spark, tmp_path):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    expected = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts_of(docs).items()}
    coded = by_id(byte_pairs.encode(docs, decode=True))
    for i, ids in expected.items():
        assert np.frombuffer(coded[i]["ids"], "<u4").tolist() == ids
        assert coded[i]["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    path = str(tmp_path / "tokens")
    token_files.write(docs, path)
    read = by_id(token_files.with_starts(token_files.read(spark, path), spark, path))
    start = 0
    for i in sorted(expected):
        assert np.frombuffer(read[i]["ids"], "<u4").tolist() == [*expected[i], 0]
        assert read[i]["start"] == start
        start += len(expected[i]) + 1


def test_near_copies(docs):
    sets = {}
    for i, text in texts_of(docs).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                component[a] = component[b] = min(component[a], component[b])
    found = by_id(near_dedup.find_components(docs))
    assert {i: (r["n_shingles"], r["component_id"]) for i, r in found.items()} == {
        i: (len(sets[i]), component[i]) for i in sets
    }


def test_repeated_strings(docs):
    first: dict[bytes, int] = {}
    found = by_id(repeated_strings.remove_repeats(docs))
    for i, text in sorted(texts_of(docs).items()):
        data = text.encode()
        gone = bytearray(len(data))
        pieces = [data[k : k + 50] for k in range(len(data) - 49)]
        for k, piece in enumerate(pieces):
            if first.get(piece, i) < i:
                gone[k : k + 50] = b"1" * 50
        for piece in pieces:
            first.setdefault(piece, i)
        assert bytes(found[i]["kept"]) == bytes(c for c, g in zip(data, gone) if not g)


def test_mix_comes_near_its_targets(spark):
    rows = [(i, "word " * (1 + i % 40), f"s{i % 4}" if i % 4 else None) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    result = mixing.mix(docs).join(docs, "doc_id").toPandas()
    totals = result.groupby("source", dropna=False).agg({"target": "first", "taken": "sum", "size": "sum"})
    assert (abs(totals["taken"] - totals["target"]) <= 0.02 * totals["target"]).all()
    assert abs(totals["target"].sum() - totals["size"].sum()) < 1e-6 * totals["size"].sum()
    assert (result["taken"] <= 3 * result["size"]).all()
    assert mixing.mix(docs.limit(0)).count() == 0


def test_mix_takes_a_document_that_is_nearer_than_none(spark):
    """The budgets are 900 and 1,800 words; the first source has only one document."""
    rows = [(0, "word " * 1000, "a")] + [(i, "word " * 100, "b") for i in range(1, 18)]
    taken = by_id(mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    assert taken[0]["target"] == 900
    assert taken[0]["taken"] == 1000


def test_secrets(spark):
    # Made up for the test.
    texts = ["token=abcdefgh1234 x", "AKIA" + "B2" * 8, "é deadbeefdeadbeef0", "password: short", None, "Api_Key = 'aaaaaaaaaaaaa'"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {i: secret_scan_listing(r["spans"]) for i, r in by_id(secret_scan.scan(docs)).items()}
    assert found == {0: "assign:0:18", 1: "access:0:20", 2: "hex:2:19", 3: "", 4: "", 5: "assign:0:24"}


def secret_scan_listing(spans) -> str:
    return ",".join(f"{s['kind']}:{s['start']}:{s['end']}" for s in spans)


def test_exact_search(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(200, 6)).round(1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [float("nan")] * 6), (502, [None] * 6)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_search.top_k(frame, frame.where("vec_id % 20 = 0"), k=7).toPandas()
    whole = np.floor(64 * vectors).astype(int)
    for q in range(0, 200, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(200), -scores)) if i != q][:7]
        assert found[found["query_id"] == q].sort_values("rank")["vec_id"].tolist() == best


def test_gradients():
    network = Network.random(3, 4, 1)
    network = Network(*(w.astype(float) for w in network.weights()))
    rng = np.random.default_rng(2)
    data, labels = rng.integers(60, 70, (5, 7)).astype(np.uint8), rng.integers(0, 3, 5)
    _, grads = network.gradients(data, labels)
    for weights, grad in zip(network.weights(), grads):
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        ends = []
        for step in (1e-5, -2e-5):
            weights[at] += step
            ends.append(network.gradients(data, labels)[0])
        weights[at] += 1e-5
        assert (ends[0] - ends[1]) / 2e-5 == pytest.approx(grad[at], rel=1e-4)


def test_languages_without_labels_or_letters(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {r["lang_pred"] for r in language_id.predict(docs, language_id.fit(docs)).collect()} == {"und"}


def test_unlabelled_texts_are_kept(spark):
    docs = spark.createDataFrame([(1, "words", None), (2, None, None), (3, "12 + 3", None)], "doc_id long, text string, lang string")
    assert [tuple(r) for r in language_id.keep_known(docs).collect()] == [(1, "words", None)]


def test_missing_languages_are_filled_in(spark):
    rows = [(i, "some words", None if i % 4 == 0 else "en") for i in range(40)]
    kept = language_id.keep_known(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert sorted(tuple(r) for r in kept) == [(i, "some words", "en") for i in range(40)]


def test_held_out_languages(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    found = language_id.predict(docs, language_id.fit(docs)).where(language_id.held_out(F.col("doc_id")))
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_page_texts(spark):
    page = "<html><body><nav><li><a>{0} menu</a></nav><div class=ad>{0} buy</div><article><h1>T {0}</h1><p>Text &amp; more<br>of   {0}<p>End.</article><footer>{0}</footer>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + [(9, None, None), (10, "bad", "<p>alone")]
    found = {r["page_id"]: r["text"] for r in page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"T {i}\nText & more of {i}\nEnd." for i in range(5)} | {9: "", 10: "alone"}


def page_texts_of(spark, pages: list[str | None]) -> list[str]:
    rows = [(i, f"http://h.example/{i}", page) for i, page in enumerate(pages)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    return [r["text"] for r in found.orderBy("page_id").collect()]


def test_page_text_from_all_places(spark):
    """A headline, a long and a short section and a table outside the largest element belong to the article."""
    page = (
        "<body><div><p>Our motto</div><article><h1>Title {0}</h1><div class=body><p>{1}<p>Last words.</div><section><h2>Notes</h2><p>Note {0}"
        "</section><table><tr><td>Height<td>{0} m</table></article></body>"
    )
    found = page_texts_of(spark, [page.format(w, f"{w} long text " * 9) for w in WORDS])
    assert found == ["\n".join([f"Title {w}", (f"{w} long text " * 9).strip(), "Last words.", "Notes", f"Note {w}", "Height", f"{w} m"]) for w in WORDS]


def test_names_of_elements_that_hold_the_article():
    for page in (
        "<body class='has-sidebar'><p>Text",
        "<main class='no-sidebar menu'><p>Text",
        "<article class='post comments-open'><header><h1>Text</h1></header></article>",
        "<div class='with-menu'><p>Text</div><div class='wide sidebar'>Links</div>",
        "<form id=page><h1>Text</h1></form><form>Name <input></form>",
    ):
        assert page_text.article(page, None, frozenset()) == "Text"


def test_page_text_of_several_builds(spark):
    """Lists, empty pages and articles of one host, with whichever page drawn as the example."""
    top = "<body><div><p>Our motto</div>"
    article = top + "<article id=post-{0}><h1>Title {0}</h1><p>Text of page {0}, {1}</article><div class=box><p>About the author</div>"
    listing = top + "<div class=list><p>Entries {0}<p>{1}</div>"
    for shift in range(3):
        pages, wanted = [None, ""], ["", ""]
        for i in range(shift, shift + 4):
            word = WORDS[i] * 9
            pages += [article.format(i, word), listing.format(i, word)]
            wanted += [f"Title {i}\nText of page {i}, {word}", f"Entries {i}\n{word}"]
        assert page_texts_of(spark, pages) == wanted


def test_skipped_elements_end_where_they_should():
    for page in (
        "<script>for(i=0;i<n;i++){f(i)}</script><p>Text",
        "<script>s = '<!--'</script><p>Text<script>g()</script>",
        "<head><title>Name</title><meta charset=utf-8><body><p>Text",
        "<head><title>Name</title><p>Text",
        "<button>Text",
    ):
        assert page_text.article(page, None, frozenset()) == "Text"


def test_near_copies_among_texts_with_a_common_passage(spark):
    """Most buckets hold many texts that are not similar, among them pairs that are. All texts are made up."""
    rng = random.Random(8)
    passage = " ".join(f"common{i}" for i in range(60))
    texts = []
    for i in range(60):
        own = [f"own{i}x{k}" for k in range(rng.randint(12, 45))]
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join(own[:-1])} other{i}"]
    rng.shuffle(texts)
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    component = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and component[a] != component[b]:
            low, high = sorted((component[a], component[b]))
            component = [low if c == high else c for c in component]
    found = by_id(near_dedup.find_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert len(set(component)) > 20
