"""Language of documents, learned from those that carry a language already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.language_model import Network, train
from pickwise.llm.pretokens import small_batches
from pickwise.session import load_table

SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARACTERS = 600
UNKNOWN = "und"


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def readable(text: Column) -> Column:
    """Whether a text holds letters; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], Network] | None:
    """Languages and a network fitted to about ``per_language`` labelled documents of each.

    The sample is bounded: of each sampled document a piece of ``SAMPLE_CHARACTERS``
    characters from a random place reaches the driver. None if no document is labelled.
    """
    usable = F.col("lang").isNotNull() & ~held_out(F.col("doc_id")) & F.col("text").rlike(r"\p{L}")
    labelled = docs.select("doc_id", "lang", "text").where(usable)
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return None
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) / float(1 << 20)
    place = F.pmod(F.xxhash64("doc_id", F.lit("place")), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1)))
    piece = F.substring("text", place.cast("int") + 1, F.lit(SAMPLE_CHARACTERS))
    rows = labelled.where(draw < shares[F.col("lang")]).select("doc_id", "lang", piece.alias("piece")).collect()
    rows = sorted((r for r in rows if r["piece"]), key=lambda r: (r["lang"], r["doc_id"] is None, r["doc_id"], r["piece"]))
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    labels = np.array([languages.index(r["lang"]) for r in rows])
    return languages, train([r["piece"].encode() for r in rows], labels, len(languages))


def predict(docs: DataFrame, model: tuple[list[str], Network] | None) -> DataFrame:
    """The columns of ``docs`` with ``lang_pred`` and ``score``, which replace columns of these names.

    ``score`` is the mean probability over all bytes of the text. A text that is
    null or has no letters is ``und`` with score 0, and so is every text if there
    was nothing to learn from.
    """
    languages, network = model or ([], None)
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 0, 512 << 10):
            texts = [(t or "").encode() for t in batch.column(0).to_pylist()]
            shares = network.pooled(texts)
            best = shares.argmax(1)
            columns = dict(zip(batch.schema.names[1:], batch.columns[1:]))
            columns["lang_pred"] = pa.array([languages[k] for k in best], pa.string())
            columns["score"] = np.clip(shares[np.arange(len(best)), best].astype(np.float64), 0, 1)
            yield pa.RecordBatch.from_pydict(columns)

    if network is None:
        return docs.select(*kept, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    given = docs.select(F.col("text").alias("__text"), readable(F.col("text")).alias("__readable"), *kept)
    schema = given.drop("__text").schema.add("lang_pred", "string").add("score", "double")
    known = F.col("__readable")
    return given.mapInArrow(run, schema).select(
        *kept,
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, F.col("score")).otherwise(0.0).alias("score"),
    )


def keep_known(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is in some language; the others are null or hold no letters.

    Where ``lang`` is null it becomes the predicted language, if there was anything to learn from.
    """
    known = docs.where(readable(F.col("text")))
    model = fit(known)
    if model is None:
        return known
    return predict(known, model).withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, with a mark on those that took no part in learning."""
    docs = load_table(spark, tables_dir, "documents").select("doc_id", "lang", "text")
    found = predict(docs.select("doc_id", "text"), fit(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
