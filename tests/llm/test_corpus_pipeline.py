import sentencepiece

import corpus_pipeline
from ledgerline.llm.jobs import document_packing, tokenizer_path
from tests.llm.conftest import prose


def test_stages_take_effect(spark, scratch):
    secret = "0123456789abcdef0123456789abcdef"  # made up for the test
    item = prose(77, 40)
    texts = {i: prose(i, 400) for i in range(30)}
    texts |= {30: texts[3], 31: f"{prose(31, 200)} {item}", 32: "too short", 33: f"{prose(33, 200)} token={secret}", 34: None}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    schema = docs.schema
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.schema.simpleString() == schema.simpleString()
    kept = {r.doc_id: r for r in docs.collect()}
    assert set(kept) == {*range(30), 33}
    assert secret not in kept[33].text and kept[33].n_chars == len(kept[33].text)
    placed = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in placed} == set(kept)
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=tokenizer_path())
    assert sum(r.length for r in placed) == sum(len(tokenizer.encode(r.text)) + 1 for r in kept.values())
    every = [len(tokenizer.encode(t or "")) + 1 for t in texts.values()]
    assert sum(r.length for r in document_packing(spark, scratch).collect()) == sum(every)


def test_no_documents_give_no_sequences(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
