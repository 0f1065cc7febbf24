import corpus_pipeline


def kept(spark, docs):
    return sorted(r.doc_id for r in corpus_pipeline.known_language(spark, docs, "").collect())


def test_texts_stay_where_nothing_is_labelled(spark, table):
    docs = table([(1, "some words", None), (2, "été", ""), (3, "12 !", None), (4, None, None)], "doc_id long, text string, lang string")
    assert kept(spark, docs) == [1, 2]
