"""Main text of web pages by wrapper induction.

Pages of one host share templates. The pages of each host are grouped by their
build, and each page is aligned with an example page of its own build. Text that
stays the same on most pages is template; all other text is the page's own and is
returned, wherever it stands. Elements that stand beside an article by their kind
or name (menus, footers, forms, adverts, comments) are never part of it.
"""

from __future__ import annotations

import functools
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pickwise.llm.page_trees import CONTAINERS, Node, align, parse
from pickwise.llm.pretokens import small_batches
from pickwise.session import cut_lineage, load_table

# Above this many hosts their wrappers are joined by a shuffle, not broadcast.
BROADCAST_HOSTS = 2_000
# A page that shares more of its text than this with the example is a copy of it and shows no template.
COPY_SHARE = 0.7
# A build of fewer of a host's pages than this is aligned with the host's most common build.
BUILD_SHARE = 0.05
# Levels of the tree that tell builds apart: html, body and three more.
UPPER_LEVELS = 5
TABLE_PARTS = frozenset("table tbody tr".split())


def own_places(root: Node) -> dict[int, tuple[Node, int]]:
    """Elements with text outside side elements, by number, each with the container that its text belongs to.

    Headings, paragraphs, lists, data cells and containers without inner blocks
    belong to the container around them.
    """
    places = {}
    todo = [(root, 0)]
    while todo:
        node, container = todo.pop()
        if node.side:
            continue
        if node.children and node.tag in CONTAINERS and node.tag not in TABLE_PARTS:
            container = node.number
        if node.texts:
            places[node.number] = node, container
        todo += [(child, container) for child in node.children]
    return places


def build_of(page: str) -> int | None:
    """A hash of the containers in the upper tree, equal for pages of one build; None for a page without text."""
    root, blocks = parse(page)
    if not blocks:
        return None
    labels, level = set(), [root]
    for _ in range(UPPER_LEVELS):
        level = [c for n in level if n.tag != "article" for c in n.children if c.tag in CONTAINERS and not c.side]
        labels.update(c.label for c in level if c.children)
    return zlib.crc32("\n".join(sorted(labels)).encode())


@functools.lru_cache(256)
def _example(page: str) -> tuple[Node, dict[int, tuple[Node, int]]]:
    root = parse(page)[0]
    return root, own_places(root)


def same_text(pages: DataFrame) -> DataFrame:
    """``host, build, node, pages``: on how many pages an element of the example has the example's text.

    Node -1 counts the pages compared. ``pages`` has ``host, build, html, example``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        same: Counter = Counter()
        for batch in small_batches(batches, 2, 4 << 20):
            for host, build, page, example in zip(*(c.to_pylist() for c in batch.columns)):
                if not page or page == example:
                    continue
                root = parse(page)[0]
                places, (other, theirs) = own_places(root), _example(example)
                equal = [y for x, y in align(root, other) if x.number in places and y.number in theirs and x.texts == y.texts]
                size = max(sum(len(t) for n, _ in p.values() for t in n.texts) for p in (places, theirs))
                if sum(len(t) for n in equal for t in n.texts) <= COPY_SHARE * size:
                    same.update((host, build, n) for n in [-1, *(n.number for n in equal)])
            if len(same) > 100_000:
                yield rows(same)
                same.clear()
        yield rows(same)

    def rows(same: Counter) -> pa.RecordBatch:
        hosts, builds, nodes = zip(*same) if same else ((), (), ())
        columns = [pa.array(hosts, pa.string()), pa.array(builds, pa.int64()), pa.array(nodes, pa.int32()), pa.array(same.values(), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["host", "build", "node", "pages"])

    counted = pages.select("host", "build", "html", "example").mapInArrow(run, "host string, build long, node int, pages long")
    return counted.groupBy("host", "build", "node").agg(F.sum("pages").alias("pages"))


def article(page: str, example: str | None, template: frozenset[int]) -> str:
    """The blocks of text of ``page`` that are not template, one per line.

    ``template`` has the elements of the example whose text most pages share. The
    text of one container is kept or left out as a whole, so that an article keeps
    headings that other articles have too.
    """
    root, blocks = parse(page)
    places = own_places(root)
    shared = set()
    if template:
        pairs = align(root, _example(example)[0])
        shared = {x.number for x, y in pairs if y.number in template and x.texts == y.texts}
    kept = {container for number, (_, container) in places.items() if number not in shared}
    return "\n".join(text for node, text in blocks if node.number in places and places[node.number][1] in kept)


def with_builds(pages: DataFrame) -> DataFrame:
    """Add ``build`` (see :func:`build_of`) to ``page_id, url, host, html``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 3, 4 << 20):
            builds = pa.array(map(build_of, batch.column(3).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, builds], [*batch.schema.names, "build"])

    return pages.mapInArrow(run, StructType([*pages.schema, StructField("build", LongType())]))


def find_examples(built: DataFrame) -> DataFrame:
    """``host, common, examples``: the most common build of each host, and an example page by build.

    Pages without text are no examples. Rare builds have none of their own.
    """
    draw = F.min(F.struct(F.xxhash64("page_id", "html").alias("draw"), "html"))["html"].alias("example")
    found = cut_lineage(built.where("build is not null").groupBy("host", "build").agg(F.count("*").alias("n"), draw), "page-builds")
    hosts = found.groupBy("host").agg(F.sum("n").alias("total"), F.max(F.struct("n", "build"))["build"].alias("common"))
    often = (F.col("build") == F.col("common")) | ((F.col("n") > 1) & (F.col("n") >= BUILD_SHARE * F.col("total")))
    entries = F.map_from_entries(F.collect_list(F.struct("build", "example")))
    return found.join(hosts, "host").where(often).groupBy("host", "common").agg(entries.alias("examples"))


def extract(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages``.

    A null or empty page has an empty text. Pages without a readable ``url`` count
    as one host. Rows that repeat a page are each extracted; other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    built = with_builds(pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html")))
    examples = cut_lineage(find_examples(built), "page-examples")
    small = examples.count() <= BROADCAST_HOSTS
    own = F.when(F.map_contains_key("examples", F.coalesce("build", "common")), F.coalesce("build", "common")).otherwise(F.col("common"))
    compared = built.where("build is not null").join(F.broadcast(examples) if small else examples, "host")
    compared = compared.select("host", own.alias("build"), "html", F.element_at("examples", own).alias("example"))
    # One entry per element of one page that most pages share.
    counts = same_text(compared).groupBy("host", "build").agg(
        F.max(F.when(F.col("node") < 0, F.col("pages"))).alias("compared"), F.collect_list(F.struct("node", "pages")).alias("nodes")
    )
    most = F.filter("nodes", lambda n: (n["node"] >= 0) & (n["pages"] * 2 > F.col("compared")))
    templates = counts.select("host", "build", F.array_sort(F.transform(most, lambda n: n["node"])).alias("template"))
    templates = templates.groupBy("host").agg(F.map_from_entries(F.collect_list(F.struct("build", "template"))).alias("templates"))
    wrappers = cut_lineage(examples.join(templates, "host", "left"), "page-wrappers")
    wrapped = built.join(F.broadcast(wrappers) if small else wrappers, "host", "left")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2, 4 << 20):
            rows = zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))
            texts = [article(page, example, frozenset(template or ())) for page, example, template in rows]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column(0), "url": batch.column(1), "text": pa.array(texts, pa.string())})

    id_type = pages.schema["page_id"].dataType.simpleString()
    found = wrapped.select(
        "page_id", "url", "html", F.element_at("examples", own).alias("example"), F.element_at("templates", own).alias("template")
    ).mapInArrow(run, f"page_id {id_type}, url string, text string")
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page (see :func:`extract`)."""
    return extract(load_table(spark, tables_dir, "pages"))
