"""Pages made up to be deep, long or broken: they take time in proportion to their size and keep their text."""

from __future__ import annotations

import random
import time

from tokenizers import Tokenizer

from pickwise.llm import page_text, token_files
from pickwise.llm.page_trees import Node, align, parse
from pickwise.llm.pretokens import read_tokenizer


def largest(a: Node, b: Node) -> int:
    """Size of the largest mapping, by trying all."""

    def rows(left: list[Node], right: list[Node]) -> int:
        if not left or not right:
            return 0
        best = max(rows(left[1:], right), rows(left, right[1:]))
        if left[0].label == right[0].label:
            best = max(best, largest(left[0], right[0]) + rows(left[1:], right[1:]))
        return best

    return 1 + rows(a.children, b.children)


def test_alignment_is_the_largest():
    rng = random.Random(1)

    def tree(depth: int) -> str:
        inner = "".join(tree(depth - 1) for _ in range(rng.randint(0, 3))) if depth else "x"
        tag = rng.choice(["div", "section", "blockquote"])
        return f"<{tag}>{inner}</{tag}>"

    for _ in range(150):
        a, b = parse(tree(3))[0], parse(tree(3))[0]
        pairs = align(a, b)
        assert len(pairs) == largest(a, b)
        assert len({x.number for x, _ in pairs}) == len({y.number for _, y in pairs}) == len(pairs)


def test_deep_long_and_broken_pages(spark):
    deep = "<body>" + "<div>" * 5000 + "<p>Deep {}</p>" + "</div>" * 5000
    long = "<body><ul>" + "".join(f"<li>Item {i}</li>" for i in range(50_000)) + "</ul><p>End {}</p>"
    broken = "<body><p>Start {}</p>" + "<a " * 50_000
    pages = [(n, f"http://{host}.example/{n}", page.replace("{}", f"number {n}")) for host, page in (("a", deep), ("b", long), ("c", broken)) for n in range(3)]
    start = time.time()
    found = page_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert time.time() - start < 60
    texts = {(r["url"], r["text"].split("\n")[-1][:14]) for r in found}
    for n in range(3):
        assert (f"http://a.example/{n}", f"Deep number {n}") in texts
        assert (f"http://b.example/{n}", f"End number {n}") in texts
        assert (f"http://c.example/{n}", f"Start number {n}"[:14]) in texts


def test_frequent_words_survive_a_full_table():
    asked = []
    words = token_files.FrequentWords(lambda w: asked.append(w) or w.encode(), most=3)
    for word in ["a", "b", "c", "a", "d", "a", "e", "f", "a", "g", "a"]:
        assert words[word] == word.encode()
    assert asked.count("a") == 1 and len(words) <= 3


def test_words_are_encoded_as_by_the_tokenizer():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    encode = token_files._encoder(read_tokenizer())
    for text in ["Hello  world's 123 übermäßig \n\t x", "日本語 👩‍👩‍👧 <|endoftext|>", "a" * 300, "don't\r\n"]:
        ids = b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)
        assert encode(text) == ids
