def test_document_lines(spark):
    from tickframe.operators.text import document_tokens, word_count

    docs = spark.createDataFrame([(1, "a b\r\nc\n"), (2, ""), (3, None), (4, "\n"), (5, "a\r\rb")], "doc_id long, text string")
    got = {r.word: r["count"] for r in word_count(document_tokens(docs)).collect()}
    assert got == {"a": 2, "b": 2, "c": 1, "": 2}
