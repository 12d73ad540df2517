"""Classifiers are judged on held-out documents that the tests make up."""

import random
import zlib

from gridflow.llm import language, quality

WORDS = {
    "aa": "kata moro sila tanu reki polo hana".split(),
    "bb": "schlump grentz pfirt zwolk drutsch knarf".split(),
    "cc": "oueaux leille éparne quois auvre étain".split(),
}


def made_up(n=240):
    r = random.Random(5)
    rows = []
    for i in range(n):
        lang = "abc"[i % 3] * 2
        rows.append((i, " ".join(r.choices(WORDS[lang], k=r.randint(8, 60))), lang))
    return rows


def is_held_out(key) -> bool:
    return zlib.crc32(str(key).encode()) % 3 == 1


def test_language(spark, documents):
    odd = [(1000, None, "aa"), (1001, "", "bb"), (1002, "12 %% --", None), (None, "kata moro sila tanu", None), (3, "kata " * 50_000, "aa")]
    rows = made_up() + odd
    got = language.document_languages(spark, documents(rows)).toPandas()
    assert len(got) == len(rows)
    by_id = got.drop_duplicates("doc_id").set_index("doc_id")
    assert by_id.loc[[1000, 1001, 1002]].lang_pred.tolist() == ["und"] * 3
    assert got[got.doc_id.isna()].lang_pred.tolist() == ["aa"]
    held = [r for r in made_up() if is_held_out(r[0])]
    assert len(held) > 40
    assert all(by_id.lang_pred[i] == lang and by_id.held_out[i] for i, _, lang in held if i != 3)
    assert got.score.between(0, 1).all()


def test_language_without_examples(spark, documents):
    got = language.document_languages(spark, documents([(0, "some words"), (2, None)])).toPandas()
    assert set(got.lang_pred) == {"und"} and not got.ambiguous.any()


def test_codewords_differ():
    for n in (2, 3, 4, 5, 9, 40):
        code = language.codewords(n)
        assert len({tuple(row) for row in code}) == n and (abs(code.sum(axis=1)) <= code.shape[1]).all()


def test_quality(spark, documents):
    r = random.Random(2)
    rows, labels = [], []
    for i in range(400):
        words = r.choices(WORDS["aa"] + WORDS["cc"] + ["the", "of", "on"], k=r.randint(20, 120))
        rows.append((i, " ".join(w + "%$#"[i % 3] * 2 for w in words) if i % 4 == 0 else " ".join(words) + "."))
        labels.append((i, int(i % 4 != 0), 0))
    rows += [(900, None), (901, ""), (None, "kata moro."), (5, rows[5][1])]
    labels += [(900, None, None), (None, 1, 0), (2, 0, 0)]
    tables = {"labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int")}
    got = quality.document_quality(spark, documents(rows, **tables)).toPandas()
    assert len(got) == len(rows) and got.score.between(0, 1).all()
    held = got[got.held_out & (got.doc_id < 400)]
    assert (held.predicted == (held.doc_id % 4 != 0)).mean() > 0.98
    assert got[got.doc_id == 5].score.nunique() == 1


def test_quality_without_labels(spark, documents):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    got = quality.document_quality(spark, documents([(1, "a b")], labels=none)).toPandas()
    assert got.score.tolist() == [0.5] and got.predicted.tolist() == [1]
