from gridflow.llm import line_dedup


def line(name, words):
    return " ".join(f"{name}{i}" for i in range(words))


def test_passages(spark, documents):
    a, b, c, short, long = line("a", 30), line("b", 15), line("c", 10), line("s", 8), line("l", 60)
    rows = [
        (1, "\n".join([line("x", 5), a, b, c, line("y", 5)])),
        (2, "\n".join([line("z", 70), short, a, b, c])),          # shifted, after a common short line
        (3, "\n".join([short, line("q", 9), a, line("r", 9), b])),  # single lines of it only
        (4, "\n".join([long, line("v", 3)])),
        (5, "\n".join([line("u", 3), long])),
        (6, "\n".join([line("k", 60), line("k", 60)])),             # repeated within the document only
        (7, long), (8, None), (9, ""), (None, long), (9, "\n\n\n"), (10, "\n\n\n"),
        (11, "\n".join([a, b])), (12, "\n".join([a, b])),           # too few words
    ]
    got = {(r.doc_id, i): r for i, r in enumerate(sorted(line_dedup.documents_without_repeats(spark, documents(rows)).collect(), key=lambda r: (str(r.doc_id), r.text or "")))}
    text = {k: [r.text for (key, _), r in got.items() if key == k] for k, _ in got}
    before = {k: sorted((t for key, t in rows if key == k), key=str) for k, _ in rows}
    assert len(got) == len(rows)
    assert text[2] == ["\n".join([line("z", 70), short])]
    assert text[5] == [line("u", 3)] and text[7] == [""] and text[None] == [""]
    for k in (1, 3, 4, 6, 8, 9, 10, 11, 12):
        assert sorted(text[k], key=str) == before[k], k
    assert next(r.removed_lines for (k, _), r in got.items() if k == 2) == [2, 3, 4]


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, shared_ int, Removed_Lines int")
    got = line_dedup.drop_repeated_passages(docs)
    assert got.columns == ["doc_id", "text", "shared_", "removed_lines"] and got.count() == 0


def test_only_whole_passages_of_one_other_document_count(spark, documents):
    a, b, c, d = (line(name, 13) for name in "abcd")
    long, tail = line("l", 60), line("t", 5)
    rows = [
        (1, "\n".join([a, b])), (2, "\n".join([c, d])), (3, "\n".join([a, b, c, d])),
        (4, "\n".join([line("x", 3), a, b, c, d])),
        (5, "\n".join([long, tail])), (6, "\n".join([tail, long, tail, line("y", 3)])),
    ]
    got = {r.doc_id: r.removed_lines for r in line_dedup.documents_without_repeats(spark, documents(rows)).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [1, 2, 3, 4], 5: [], 6: [1, 2]}


def test_passages_with_one_hash_but_different_texts_stay(spark):
    hashes = range(1500)
    shared = spark.createDataFrame([(at, [(h, 1, h, at == 1) for h in hashes]) for at in (1, 2)], "at long, shared array<struct<pos int, span int, hash long, first boolean>>")
    passages = spark.createDataFrame([(h, f"{h} {n * (h != 7)}") for h in hashes for n in (0, 1)], "hash long, text string")
    assert [(r.at, [tuple(w) for w in r.repeats]) for r in line_dedup._proven(shared, passages).collect()] == [(2, [(7, 1)])]
