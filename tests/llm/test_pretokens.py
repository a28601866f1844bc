import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pickwise.llm import byte_pairs, pretokens, token_files

# Made up for the test: white space in all places, a zero byte, digits that are no decimals.
ODD = ["a  b, c", " a ", "\n x\t y's", "a\0 b \0c", "x 　 y", "½ ² x٣ 3²", "", " ", "one two, two,\r\n three", "a\x85 b"]


@pytest.mark.parametrize("text", ODD)
def test_pieces_hold_whole_words(text):
    pieces = pretokens.split_pieces(text)
    assert [w for p in pieces for w in pretokens.split_words(p)] == pretokens.split_words(text)
    expected = Tokenizer.from_str(pretokens.read_tokenizer()).encode(text, add_special_tokens=False).ids
    assert token_files._encoder(pretokens.read_tokenizer())(text) == b"".join(i.to_bytes(4, "little") for i in expected)


def test_known_pieces_are_not_split_again(monkeypatch):
    encoder = token_files._encoder(pretokens.read_tokenizer())
    ids = encoder("First words, then more words.")
    monkeypatch.setattr(pretokens, "split_words", None)
    assert encoder("First words, then more words.") == ids


def test_workers_keep_no_words_after_a_task(spark):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    assert byte_pairs.encode(docs).count() == 200
    byte_pairs.encode(docs).write.format("noop").mode("overwrite").save()
    tokenizer = pretokens.read_tokenizer()

    def held(batches):
        for batch in batches:
            encoder, pairs = byte_pairs._loaded(tokenizer)
            words = len(encoder.pieces) + len(encoder.pieces.before) + pairs.compatible.cache_info().currsize
            yield batch.from_pydict({"n": [words]})

    assert {r["n"] for r in spark.range(16).mapInArrow(held, "n long").collect()} == {0}
