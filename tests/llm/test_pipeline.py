import os

from tokenizers import Tokenizer

import corpus_pipeline
from workforge.llm.tables import read
from workforge.llm.tokens import tokenizer_json


def test_stages_keep_the_columns_and_shrink(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        columns, before = docs.columns, ids
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        ids = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids <= before and len(ids) > 0.5 * len(before), name
        assert docs.columns == columns or name == "encoding"


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.isEmpty()


def test_encoding_gives_ids_and_the_text_they_decode_to(spark, table):
    texts = {1: "Some made-up words, and more.", 2: "", 3: None}
    tokenizer = Tokenizer.from_str(tokenizer_json())
    for row in corpus_pipeline.encoded(spark, table(list(texts.items()), "doc_id long, text string"), "").collect():
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == b"".join(i.to_bytes(4, "little") for i in ids)
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)
