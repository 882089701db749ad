from ledgerline.llm.toxicity import Model, learn, score, score_toxicity
from tests.llm.conftest import prose

INSULT = "grumbleface"  # an insult made up for the tests


def labelled(n):
    """Every fifth text holds the insult in one of its sentences."""
    texts = []
    for i in range(n):
        words = prose(i, 60).split()
        if i % 5 == 0:
            words[30] = INSULT
        texts.append((i, " ".join(words)))
    return texts


def test_held_out_texts_and_their_sentences(spark, make_docs):
    texts = labelled(400)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)] + [(7, None), (None, 1)], "doc_id long, toxic int")
    model = learn(make_docs(texts), labels)
    found = {r.doc_id: r for r in score_toxicity(make_docs(texts), model).collect()}
    assert all(found[i].predicted == int(i % 5 == 0) for i in range(300, 400))
    guilty = found[300].offending
    assert len(guilty) == 1 and INSULT in texts[300][1][guilty[0].start : guilty[0].end]


def test_noisy_or():
    model = Model(0.0, {b"bad": 50.0})
    assert score("é. é".encode(), model)[0] == 0.75
    assert score(b"fine", Model(-50.0, {}))[0] < 1e-9
    (start, end, _), *_ = score("é!so bad. ok".encode(), Model(-9.0, {b"bad": 50.0}))[1]
    assert "é!so bad. ok"[start:end] == "so bad"


def test_odd_rows(spark, make_docs, odd_rows):
    rows = score_toxicity(make_docs(odd_rows), Model(-1.0, {b"the": 1.0})).collect()
    assert len(rows) == len(odd_rows) and all(0 <= r.score <= 1 for r in rows)
    assert {r.score for r in rows if r.doc_id in (1, 2, 3)} == {0.0}
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert all(r.predicted == 0 for r in score_toxicity(make_docs(odd_rows), learn(make_docs(odd_rows), none)).collect())
    assert score_toxicity(make_docs([]), Model(0.0, {})).count() == 0
