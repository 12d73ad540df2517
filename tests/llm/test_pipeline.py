import random

import corpus_pipeline
from gridflow.llm import bpe


def test_stages(spark, documents):
    r = random.Random(4)
    words = {"aa": "kata moro sila tanu reki polo hana".split(), "bb": "schlump grentz pfirt zwolk drutsch knarf".split()}
    text = lambda lang, n=60: " ".join(r.choice(words[lang]) + str(r.randrange(50)) for _ in range(n))
    rows = [(i, text("ab"[i % 2] * 2), "ab"[i % 2] * 2, "st"[i % 3 % 2]) for i in range(120)]
    copy, passage = rows[3][1].split(), text("aa", 70)
    copy[30] = "changed"
    rows += [(200, " ".join(copy), "bb", "s"), (201, rows[5][1], "bb", "t"), (202, None), (203, "12 34", "aa", "s"), (204, ""),
             (205, text("aa") + "\n" + passage, None, "s"), (206, text("bb") + "\n" + passage, "bb", "s"), (None, text("aa"), "aa", None), rows[0]]
    folder = documents(rows)
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert tuple(docs.columns) == corpus_pipeline.COLUMNS
        seen[name] = docs.toPandas()
    ids = {name: set(d.doc_id.dropna()) for name, d in seen.items()}
    clean = set(range(120)) | {200, 201, 205, 206}
    assert ids["language"] == clean and len(seen["language"]) == len(rows) - 3
    assert ids["lines"] == clean - {201}
    assert passage not in seen["lines"].set_index("doc_id").text[206] and passage in seen["lines"].set_index("doc_id").text[205]
    assert ids["near copies"] == clean - {200, 201} and not seen["near copies"].doc_id.duplicated().any()
    assert seen["near copies"].doc_id.isna().sum() == 1
    assert seen["mixture"].groupby("doc_id").size().max() <= 3
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, folder).toPandas()
    assert tokens.intact.all() and len(tokens) == len(seen["mixture"])
    assert (tokens.n_tokens == tokens.token_ids.map(len) // 4).all()


def test_empty(spark, documents):
    assert corpus_pipeline.run(spark, documents([])).count() == 0
    assert bpe.read_ranks()
